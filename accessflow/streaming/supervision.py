"""Keeping several streaming queries of one session running, each on its own.

Spark leaves the other queries of a session alone when one fails, but does
not start the failed one again.  ``supervise`` does: a consumer that ended is
started anew from its checkpoint, while the others never notice.
"""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Callable, Mapping

from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)

Start = Callable[[], StreamingQuery]


def supervise(
    consumers: Mapping[str, Start],
    *,
    until_done: bool = False,
    poll_s: float = 1.0,
    first_delay_s: float = 1.0,
    longest_delay_s: float = 300.0,
    give_up_after: int | None = None,
) -> Counter[str]:
    """Start all consumers and restart whichever fails; returns the restarts of each.

    Every function in ``consumers`` starts its query from that consumer's own
    checkpoint.  A consumer that keeps failing before it completes a
    micro-batch waits twice as long before each new start.  With
    ``until_done``, for queries that read what is there and end, a consumer
    is done once it ends without an error; otherwise it is restarted then too,
    and the call blocks for good.  After ``give_up_after`` failures in a row
    the other consumers are stopped and the error is raised.
    """
    running: dict[str, StreamingQuery] = {}
    waiting = {name: 0.0 for name in consumers}
    in_a_row: Counter[str] = Counter()
    restarts: Counter[str] = Counter({name: -1 for name in consumers})

    def failed(name: str, error: Exception | None) -> None:
        in_a_row[name] += 1
        if error and give_up_after is not None and in_a_row[name] >= give_up_after:
            for query in running.values():
                query.stop()
            raise error
        delay = min(longest_delay_s, first_delay_s * 2 ** (in_a_row[name] - 1))
        log.warning("%s ended and starts again in %s s: %s", name, delay, error or "no error")
        waiting[name] = time.monotonic() + delay

    while running or waiting:
        for name in [name for name, at in waiting.items() if at <= time.monotonic()]:
            del waiting[name]
            restarts[name] += 1
            try:
                running[name] = consumers[name]()
            except Exception as error:
                failed(name, error)
        for name, query in list(running.items()):
            active = query.isActive
            if query.lastProgress is not None:
                in_a_row[name] = 0
            if not active:
                del running[name]
                error = query.exception()
                if error or not until_done:
                    failed(name, error)
        if running or waiting:
            time.sleep(poll_s)
    return restarts
