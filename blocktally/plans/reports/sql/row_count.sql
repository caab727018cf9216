SELECT count(*) AS count FROM block_profits
