"""Repeated deliveries removed from a stream, with one bit of state per message.

The offsets of a topic partition are cut into blocks, and the state of a
block is a bitmap of the offsets that have arrived.  State grows by a row
per block instead of a row per message, and stays exact without a watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

DELIVERED = "topic string, partition int, offset bigint, value binary"
OFFSETS_A_BLOCK = 8192


def _unseen(offsets_a_block: int) -> Callable[..., Iterator[pd.DataFrame]]:
    def unseen(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        bits = np.frombuffer(state.get[0], np.uint8) if state.exists else np.zeros(-(-offsets_a_block // 8), np.uint8)
        seen = np.unpackbits(bits).astype(bool)
        for part in parts:
            at = part["offset"].to_numpy() % offsets_a_block
            new = ~seen[at] & ~part["offset"].duplicated().to_numpy()
            seen[at] = True
            yield part.loc[new, ["topic", "partition", "offset", "value"]]
        state.update((np.packbits(seen).tobytes(),))

    return unseen


def first_deliveries(messages: DataFrame, offsets_a_block: int = OFFSETS_A_BLOCK) -> DataFrame:
    """topic, partition, offset and value of every message of a stream, each position once.

    A position that arrives again, in the same batch, a later one or after a
    restart, is left out; equal values at different positions stay.  Every
    message must have an offset.
    """
    block = F.floor(F.col("offset") / offsets_a_block).alias("block")
    return (
        messages.select("topic", "partition", "offset", "value", block)
        .groupBy("topic", "partition", "block")
        .applyInPandasWithState(
            _unseen(offsets_a_block), DELIVERED, "seen binary", "append", GroupStateTimeout.NoTimeout
        )
    )
