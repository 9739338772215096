"""Registry of the jobs that the `stream` command can run on the order log."""

from typing import NamedTuple

from tillscope.streaming.alerts import ChurnReturnAlerts, SegmentMoves
from tillscope.streaming.job import StreamJob
from tillscope.streaming.learning import DailyKMeansJob, OnlineKMeansJob
from tillscope.streaming.ledger import LiveCustomerValuesJob
from tillscope.streaming.nightly import NightlyRefitJob
from tillscope.streaming.release_tagging import ReleaseTaggingJob
from tillscope.streaming.resends import MessageDeduplicationJob
from tillscope.streaming.segment_activity import (
    LatestOrdersJob,
    SegmentBuyersJob,
    SegmentRevenueJob,
)
from tillscope.streaming.sessions import OrderSessionizationJob
from tillscope.streaming.tagging import DeadLetterJob, PurchaseTaggingJob
from tillscope.streaming.traffic import (
    HourlyOrdersJob,
    IngestDelayJob,
    LastHourEventsJob,
)


class StreamingJobSpec(NamedTuple):
    """A job class and the inputs its constructor takes after the SparkSession and output folder."""

    kind: type[StreamJob]
    inputs: tuple[str, ...]


STREAMING_JOBS = {
    "purchases": StreamingJobSpec(PurchaseTaggingJob, ("segments",)),
    "dead-letters": StreamingJobSpec(DeadLetterJob, ("segments",)),
    "drop-resends": StreamingJobSpec(MessageDeduplicationJob, ("watermark",)),
    "follow-releases": StreamingJobSpec(ReleaseTaggingJob, ("releases",)),
    "feed": StreamingJobSpec(LatestOrdersJob, ("segments",)),
    "hourly-orders": StreamingJobSpec(HourlyOrdersJob, ()),
    "last-hour": StreamingJobSpec(LastHourEventsJob, ("watermark",)),
    "ingest-delay": StreamingJobSpec(IngestDelayJob, ("watermark",)),
    "revenue": StreamingJobSpec(SegmentRevenueJob, ("segments",)),
    "buyers": StreamingJobSpec(SegmentBuyersJob, ("segments",)),
    "sessions": StreamingJobSpec(OrderSessionizationJob, ("segments",)),
    "values": StreamingJobSpec(LiveCustomerValuesJob, ("history", "as_of")),
    "moves": StreamingJobSpec(SegmentMoves, ("history", "centres", "as_of")),
    "churn-returns": StreamingJobSpec(ChurnReturnAlerts, ("segments", "history")),
    "daily-centres": StreamingJobSpec(DailyKMeansJob, ("history", "centres")),
    "online-centres": StreamingJobSpec(OnlineKMeansJob, ("history", "centres")),
    "nightly-refit": StreamingJobSpec(
        NightlyRefitJob, ("history", "centres", "values", "segments")
    ),
}
