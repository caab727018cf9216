"""Builder leaderboards and organisation share reports over one or more time windows."""
