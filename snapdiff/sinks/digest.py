"""One digest per chat channel and poll, cut into posts that the chat service accepts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.sinks.payloads import enabled_channels, subscriptions

#: Most characters of a post.
POST_CHARS = 2000
_POST = pa.schema([("channel", pa.string()), ("kind", pa.string()), ("poll_id", pa.int64()),
                   ("post_no", pa.int64()), ("text", pa.string())])


def chosen_feeds(channels: DataFrame, channel_feeds: DataFrame) -> DataFrame:
    """Enabled channels with the feeds they subscribe to; a channel that names none gets every feed."""
    chosen = channel_feeds.select("channel", "feed").distinct()
    picky = enabled_channels(channels).join(chosen, "channel").select("channel", "kind", "url", "feed")
    return picky.unionByName(subscriptions(channels.join(chosen, "channel", "left_anti")))


def fill_posts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill posts with messages (channel, kind, poll_id, message) that arrive in digest order.

    Only the open post is kept between rows, so a digest may have any length.
    """
    post: tuple | None = None
    for batch in batches:
        done = []
        for channel, kind, poll, message in zip(*[column.to_pylist() for column in batch.columns]):
            if post and (post[0], post[2]) != (channel, poll):
                done.append(post)
                post = None
            for at in range(0, max(1, len(message)), POST_CHARS):
                piece = message[at:at + POST_CHARS]
                if post and len(post[4]) + 1 + len(piece) <= POST_CHARS:
                    post = (*post[:4], f"{post[4]}\n{piece}")
                    continue
                if post:
                    done.append(post)
                post = (channel, kind, poll, post[3] + 1 if post else 1, piece)
        if done:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), _POST.names).cast(_POST)
    if post:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in post], _POST.names).cast(_POST)


def digests(alerts: DataFrame, channels: DataFrame, channel_feeds: DataFrame) -> DataFrame:
    """The posts of every channel's digest of every poll: channel, kind, poll_id, post_no and text."""
    return (alerts.join(chosen_feeds(channels, channel_feeds), "feed")
            .repartition("channel", "poll_id").sortWithinPartitions("channel", "poll_id", "feed", "target", "item")
            .select("channel", "kind", "poll_id", "message")
            .mapInArrow(fill_posts, "channel string, kind string, poll_id long, post_no long, text string"))
