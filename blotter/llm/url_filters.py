"""Point-in-time matching of captures against the blocklists and allowlists in effect at fetch time.

A list is a change log. Each entry has a ``category``, a ``pattern``, an ``action`` (``block``, ``allow`` or
``remove``) and an ``effective_at`` timestamp. A pattern is a domain with an optional path: ``example.com/a``
matches that host and its subdomains, and the path ``/a`` and its subpaths. Matching ignores case, scheme, user,
port, query and fragment, and normalizes redundant percent-encoding and dot segments: ``/b/../%61`` equals ``/a``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import pack_input_columns, unpack_input_columns
from blotter.operators.ordered import OrderedGroups
from blotter.plans.evaluation import with_computed
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import Stored, checkpoint, store

# Highest precedence first; breaks ties between entries with the same pattern and timestamp.
ACTIONS = ("block", "allow", "remove")
RESULT_COLUMNS = ("blocked", "category", "pattern", "listed_since")

_URL_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::[0-9]*)?([^?#\s]*)"
# A percent sign that does not begin the escape of a letter, a digit or one of "-._~" (RFC 3986, section 2.3).
_PRESERVED_PERCENT_PATTERN = "%(?!2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"
_LISTING_KEYS = ["category", "pattern"]
_VISIT_KEYS = ["address", "at"]
_MAX_TIMESTAMP = (1 << 63) - 1


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build each listing's validity intervals (``category``, ``pattern``, ``action``, ``valid_from``, ``valid_to``).

    The start is inclusive, the end is exclusive, and null means unbounded. An entry that repeats the current action
    is a no-op, and one without a date has an unbounded start. Entries without a host or a known action are ignored,
    and a null category is treated as an empty string.
    """
    cleaned = with_computed(
        entries.select("category", "pattern", "action", "effective_at"),
        category=F.coalesce("category", F.lit("")),
        pattern=normalize_url(F.col("pattern")),
        rank=F.array_position(F.lit(list(ACTIONS)), F.lower("action")),
        valid_from=F.col("effective_at").cast("timestamp_ntz"),
    ).filter("rank > 0 AND pattern != ''")
    action = F.element_at(F.lit(list(ACTIONS)), F.min("rank").cast("int")).alias(
        "action"
    )
    history = OrderedGroups.of(
        cleaned.groupBy(*_LISTING_KEYS, "valid_from").agg(action),
        _LISTING_KEYS,
        ["valid_from"],
    )
    action_changed = ~F.col("action").eqNullSafe(F.col("before"))
    with_prev_action = history.with_previous("before", F.col("action"))
    with_valid_to = with_prev_action.with_next(
        "valid_to", F.when(action_changed, F.col("valid_from"))
    )
    intervals = with_valid_to.frame.filter(
        action_changed & (F.col("action") != "remove")
    )
    return intervals.select(*_LISTING_KEYS, "action", "valid_from", "valid_to")


def with_url_verdicts(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the best matching listing to each capture (``url``, ``fetched_at``).

    Listings valid at fetch time are ranked by longest host, then longest path, then block before allow, then
    category in ascending order. ``category``, ``pattern`` and ``listed_since`` are null if no listing matches.
    A capture with an unparseable URL is not blocked, and one without a timestamp is matched against the latest
    state of the lists. Duplicate captures all get the same result.
    """
    intervals = store(
        build_validity_intervals(entries),
        labels=F.max(_count_host_labels("pattern")),
        segments=F.max(_count_url_segments("pattern")),
    )
    fetch_micros = F.coalesce(
        _to_epoch_micros(F.col("fetched_at")), F.lit(_MAX_TIMESTAMP)
    )
    visits = with_computed(
        pack_input_columns(captures, url=F.col("url"), at=fetch_micros),
        address=normalize_url(F.col("url")),
    )
    # Truncate each address to the maximum pattern depth to bound its number of candidate patterns.
    max_depths = (intervals.totals[name] or 1 for name in ("labels", "segments"))
    visits = visits.withColumn(
        "address", _truncate_address(F.col("address"), *max_depths)
    )

    matches = _join_periods_as_of(
        _find_candidate_listings(visits.select(*_VISIT_KEYS).distinct(), intervals),
        intervals.frame,
    )
    precedence = (
        -F.length(F.substring_index("pattern", "/", 1)),
        -F.length("pattern"),
        F.col("action") != "block",
    )
    top_listing = F.min(
        F.struct(
            F.struct(*precedence).alias("precedence"),
            *_LISTING_KEYS,
            "action",
            "valid_from"
        )
    )
    best_matches = (
        matches.groupBy(*_VISIT_KEYS)
        .agg(top_listing.alias("listing"))
        .select(*_VISIT_KEYS, "listing.*")
        .drop("precedence")
    )
    joined = lookup_join(visits, best_matches, _VISIT_KEYS, "left").withColumnRenamed(
        "valid_from", "listed_since"
    )
    return unpack_input_columns(
        joined.withColumn("blocked", F.col("action").eqNullSafe("block")),
        *RESULT_COLUMNS
    )


def normalize_url(url: Column) -> Column:
    """Normalize a URL to a canonical lowercase ``host/path``, or an empty string if it has no host.

    Decodes unreserved escapes, resolves ``.`` and ``..``, drops empty segments and trims ``*`` and ``.`` off the host.
    """
    lowercase_url = _decode_unreserved_escapes(F.lower(F.coalesce(url, F.lit(""))))
    host = F.btrim(F.regexp_extract(lowercase_url, _URL_PATTERN, 1), F.lit("*."))
    path = _remove_dot_segments(
        F.regexp_replace(F.regexp_extract(lowercase_url, _URL_PATTERN, 2), "/+", "/")
    )
    return F.when(host == "", "").otherwise(F.btrim(F.concat(host, path), F.lit("/")))


def _decode_unreserved_escapes(lowercase_url: Column) -> Column:
    """Decode unreserved characters only. Other percent signs are escaped first, so malformed escapes cannot fail."""
    escaped = F.replace(
        F.regexp_replace(lowercase_url, _PRESERVED_PERCENT_PATTERN, "%25"),
        F.lit("+"),
        F.lit("%2b"),
    )
    return F.when(
        lowercase_url.contains("%"), F.lower(F.url_decode(escaped))
    ).otherwise(lowercase_url)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments without traversing above the root path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.left(
            acc, F.length(acc) - F.length(F.substring_index(acc, "/", -1)) - 1
        )
        child = F.concat(acc, F.lit("/"), segment)
        return (
            F.when(segment == "..", parent)
            .when(segment.isin("", "."), acc)
            .otherwise(child)
        )

    return F.when(
        path.contains("/."), F.aggregate(F.split(path, "/"), F.lit(""), apply_segment)
    ).otherwise(path)


def _find_candidate_listings(visits: DataFrame, intervals: Stored) -> DataFrame:
    """Join each visit to every listing that matches its address, regardless of validity interval."""
    exploded = visits.withColumn(
        "labels", F.explode(F.sequence(F.lit(1), _count_host_labels("address")))
    )
    exploded = exploded.withColumn(
        "segments", F.explode(F.sequence(F.lit(1), _count_url_segments("address")))
    )
    patterns = exploded.select(
        *_VISIT_KEYS,
        _truncate_address(F.col("address"), F.col("labels"), F.col("segments")).alias(
            "pattern"
        )
    )
    return lookup_join(
        patterns,
        intervals.narrowed(intervals.frame.select(*_LISTING_KEYS).distinct()),
        ["pattern"],
    )


def _join_periods_as_of(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join visits to intervals: union both, sort by listing and time, and forward-fill the latest interval.

    Each visit is compared with one interval however long the history, and one sort spreads listings evenly over tasks.
    """
    start_micros = F.coalesce(
        _to_epoch_micros(F.col("valid_from")), F.lit(-_MAX_TIMESTAMP)
    ).alias("at")
    start_events = intervals.select(
        *_LISTING_KEYS, start_micros, F.struct(*intervals.columns).alias("period")
    )
    # Interval rows have a null address, so they sort before visits with the same timestamp.
    events = checkpoint(start_events.unionByName(candidates, allowMissingColumns=True))
    timeline = OrderedGroups.of(
        events, [], [*_LISTING_KEYS, "at", "address"]
    ).with_previous("latest", F.col("period"))
    matches = timeline.frame.filter(
        "period IS NULL AND latest.category = category AND latest.pattern = pattern"
    )
    is_active = F.col("valid_to").isNull() | (
        F.col("at") < _to_epoch_micros(F.col("valid_to"))
    )
    return matches.select(*_VISIT_KEYS, "latest.*").filter(is_active)


def _truncate_address(
    address: Column, n_labels: Column | int, n_segments: Column | int
) -> Column:
    """Keep the last ``n_labels`` host labels and the first ``n_segments`` segments, counting the host as one."""

    def substring_index(text: Column, separator: str, count: Column | int) -> Column:
        return F.call_function("substring_index", text, F.lit(separator), F.lit(count))

    host = substring_index(address, "/", 1)
    return F.concat(
        substring_index(host, ".", -n_labels),
        F.substr(substring_index(address, "/", n_segments), F.length(host) + 1),
    )


def _count_host_labels(address_col: str) -> Column:
    return F.size(F.split(F.substring_index(address_col, "/", 1), r"\."))


def _count_url_segments(address_col: str) -> Column:
    return F.size(F.split(address_col, "/"))


def _to_epoch_micros(timestamp: Column) -> Column:
    """Convert wall-clock time to epoch microseconds, without applying a time zone to naive timestamps."""
    return F.timestamp_diff(
        "MICROSECOND",
        F.expr("TIMESTAMP_NTZ '1970-01-01'"),
        timestamp.cast("timestamp_ntz"),
    )
