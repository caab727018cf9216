"""Jobs that publish report messages to the outbox."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, date, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import functions as F

from blocktally.functions.times import (
    HOUR,
    TimeWindow,
    as_utc,
    timestamp_literal,
    report_end_on,
)
from blocktally.plans.reports import messages
from blocktally.plans.reports.counts import daily_counts
from blocktally.plans.reports.custom import SqlReport
from blocktally.rules import FIRST_REPORT_DATE, LEADERBOARD, ORG_SHARE, REPORT_HOUR
from blocktally.sinks import Outbox
from blocktally.sources import Source
from blocktally.workspace import checkpoint

# Built-in report name -> (renderer, tables required in addition to the counts).
REPORTS = {
    LEADERBOARD: (messages.leaderboard_messages, ("builders",)),
    ORG_SHARE: (messages.org_share_messages, ("builders", "aliases")),
}

Report = str | SqlReport


def publish_reports(
    source: Source,
    outbox: Outbox,
    as_of: datetime | None = None,
    reports: Sequence[Report] = tuple(REPORTS),
) -> list[str]:
    """Publish reports for the 24 hours ending at `as_of` (default: now) and return their names.

    Each report is a built-in report name or a `SqlReport`. It overwrites its earlier message for
    that date, but only a run for the scheduled window can overwrite that window's message.

    Deliveries are counted once to keep the built-in reports consistent. Reports run concurrently,
    and one failure does not stop the others; failures are raised at the end as an `ExceptionGroup`.
    """
    window = TimeWindow.ending(as_of)
    if len(set(map(_report_name, reports))) < len(reports):
        raise ValueError("Two reports have the same name")
    if window.end != (scheduled_end := report_end_on(window.end.date())):
        reports = _unpublished_reports(reports, outbox, scheduled_end)
    metadata_cols = {
        "report_date": F.lit(window.end.date()),
        "window_end": timestamp_literal(window.end),
    }

    def submit_task(task: Callable, *args: Report) -> Future:
        return pool.submit(inheritable_thread_target(source.spark)(task), *args)

    def publish(report: Report) -> None:
        if isinstance(report, SqlReport):
            message = report.messages(source, window)
        else:
            render, tables = REPORTS[report]
            message = render(counts_future.result(), *source.tables(*tables))
        outbox.publish(message.withColumns(metadata_cols))

    with ThreadPoolExecutor() as pool:
        if any(report in REPORTS for report in reports):
            counts_future = submit_task(
                lambda: checkpoint(source.builder_counts(window))
            )
        futures = {
            _report_name(report): submit_task(publish, report) for report in reports
        }
    if failures := {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }:
        raise ExceptionGroup(
            f"Could not publish {', '.join(failures)}", list(failures.values())
        )
    return list(futures)


def latest_due_date(now: datetime) -> date | None:
    """Return the latest report day completed by `now`, or None if no report is due yet."""
    due_date = (as_utc(now) - REPORT_HOUR * HOUR).date()
    return due_date if due_date >= FIRST_REPORT_DATE else None


def publish_due_reports(
    source: Source,
    outbox: Outbox,
    now: datetime | None = None,
    reports: Sequence[Report] = tuple(REPORTS),
) -> list[str]:
    """Publish the reports missing from the outbox for the latest due date and return their names.

    Intended for scheduled runs. It is safe to run late, repeatedly, after a manual run, or after a
    run that published only some reports. Earlier missed days require a backfill.
    """
    due_date = latest_due_date(now or datetime.now(UTC))
    if not due_date:
        return []
    window_end = report_end_on(due_date)
    return publish_reports(
        source, outbox, window_end, _unpublished_reports(reports, outbox, window_end)
    )


def backfill(
    source: Source,
    outbox: Outbox,
    first_day: date | None = None,
    last_day: date | None = None,
    latest_only: bool = False,
) -> None:
    """Publish both reports for each day in the range that has deliveries, in a single pass."""
    deliveries = source.deliveries_in(TimeWindow.of_days(first_day, last_day))
    counts = daily_counts(deliveries, first_day, last_day, latest_only)
    outbox.publish(
        messages.build_daily_messages(counts, *source.tables("builders", "aliases"))
    )


def _report_name(report: Report) -> str:
    return report.name if isinstance(report, SqlReport) else report


def _unpublished_reports(
    reports: Sequence[Report], outbox: Outbox, window_end: datetime
) -> list[Report]:
    return [
        report
        for report in reports
        if not outbox.holds(_report_name(report), window_end)
    ]
