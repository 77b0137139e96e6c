"""Column expressions used across the chart jobs.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation; none is a Python UDF.
"""

from chartlake.functions.credits import (
    ampersand_credits,
    comma_credits,
    credit_count,
    split_credits,
)
from chartlake.functions.dates import (
    chart_week_end,
    chart_week_start,
    last_thursday_before,
    week_end_from_start,
    week_start_from_end,
)
from chartlake.functions.filenames import (
    date_from_filename,
    feed_route,
    file_name_of,
    layout_of,
    market_from_filename,
)
from chartlake.functions.growth import format_growth, previous_rank_or_default, video_url

__all__ = [
    "ampersand_credits",
    "chart_week_end",
    "chart_week_start",
    "comma_credits",
    "credit_count",
    "date_from_filename",
    "feed_route",
    "file_name_of",
    "format_growth",
    "last_thursday_before",
    "layout_of",
    "market_from_filename",
    "previous_rank_or_default",
    "split_credits",
    "video_url",
    "week_end_from_start",
    "week_start_from_end",
]
