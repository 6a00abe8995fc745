"""Cluster operators with correlated outages, which suggest a shared host or network."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ledger_metrics.functions import bitsets
from ledger_metrics.operators.components import connected_components
from ledger_metrics.operators.epochs import UNKNOWN_EPOCH
from ledger_metrics.operators.keyed import lookup
from ledger_metrics.operators.ordered import (
    SPARSE_LEVELS,
    GroupSum,
    RunningSum,
    with_running_aggregates,
)
from ledger_metrics.operators.stakes import EPOCH_KEY, OPERATOR_EPOCH_KEY
from ledger_metrics.settings import check_integer_at_least
from ledger_metrics.sources.files import materialize, scratch_folder

PAGE_KEY = ["domain_id", "page"]
OPERATOR_KEY = ["operator_id", "domain_id"]
SERVICE_INTERVAL_COLUMNS = ["spell_start", "spell_end"]

# Target tile size: the number of an epoch's operators that one task compares with the others.
TILE_OPERATORS = 1024


def _build_history_bitmaps(events: DataFrame, operator_epochs: DataFrame) -> DataFrame:
    """Build bitmaps of the epochs in which each operator ``served`` and was ``down``, per page of epochs."""
    epoch = col("epoch_index")
    served_epochs = operator_epochs.select(
        *OPERATOR_EPOCH_KEY, lit(False).alias("is_event")
    )
    rows = served_epochs.union(events.select(*OPERATOR_EPOCH_KEY, lit(True))).filter(
        epoch != UNKNOWN_EPOCH
    )
    served = bit_or(when(~col("is_event"), bitsets.bit_mask(epoch)).otherwise(0))
    flagged = bit_or(when(col("is_event"), bitsets.bit_mask(epoch)).otherwise(0))
    pages = rows.groupBy(
        "operator_id", "domain_id", bitsets.page_start(epoch).alias("page")
    )
    return pages.agg(
        served.alias("served"), served.bitwiseAND(flagged).alias("down")
    ).filter(col("served") != 0)


def _build_operator_profiles(histories: DataFrame, min_shared: int) -> DataFrame:
    """Profile operators with an outage, assigning one representative (``delegate``) to identical histories.

    Operators with identical histories are linked to each other and have the same neighbours, so only the
    representative is compared. ``twins`` counts the operators it represents, including itself. Histories are
    identified by a 128-bit digest.
    """
    digests = (
        bit_xor(xxhash64(lit(seed), *PAGE_KEY, "served", "down")) for seed in (1, 2)
    )
    operators = histories.groupBy("operator_id").agg(
        F.sum(bit_count("down")).alias("outages"),
        count("*").alias("pages"),
        array(*digests).alias("digest"),
    )
    # Operators with too few outages to be linked stay separate, even if their histories are identical.
    singleton_key = when(col("outages") < min_shared, col("operator_id"))
    operators = operators.filter(col("outages") > 0).withColumn("loner", singleton_key)
    equivalence_classes = operators.groupBy("digest", "loner").agg(
        F.min("operator_id").alias("delegate"), count("*").alias("twins")
    )
    return lookup(operators, equivalence_classes, ["digest", "loner"]).drop(
        "digest", "loner"
    )


def _outages_with_service_intervals(
    histories: DataFrame, representatives: DataFrame, scratch: str
) -> DataFrame:
    """Return each representative's outages with the contiguous service interval that contains them.

    ``crowd`` is the number of representatives down in the epoch. Only epochs with an outage affect whether a pair
    is linked, so ``place`` numbers just those epochs within a domain. ``nth`` is the outage's sequence number
    among the operator's ``career_outages`` outages in that domain.
    """
    epoch = explode(bitsets.members(col("served"), col("page"))).alias("epoch_index")
    served = lookup(histories, representatives, ["operator_id"], "inner")
    served = served.select(*representatives.columns, "domain_id", "down", epoch)
    served = served.withColumn(
        "down",
        (col("down").bitwiseAND(bitsets.bit_mask(col("epoch_index"))) != 0).cast("int"),
    )
    counts = (
        served.filter(col("down") == 1)
        .groupBy(*EPOCH_KEY)
        .agg(count("*").alias("crowd"))
    )
    epoch_ranks = with_running_aggregates(
        counts, ["domain_id"], ["epoch_index"], SPARSE_LEVELS, place=RunningSum(lit(1))
    )
    ranked = materialize(lookup(served, epoch_ranks, EPOCH_KEY, "inner"), scratch)

    aggregates = {
        "served": RunningSum(lit(1)),
        "nth": RunningSum("down"),
        "career_outages": GroupSum("down"),
    }
    numbered = with_running_aggregates(
        ranked, OPERATOR_KEY, ["place"], **aggregates
    ).withColumn("spell", col("place") - col("served"))
    intervals = numbered.groupBy(*OPERATOR_KEY, "spell").agg(
        F.min("place").alias("spell_start"), F.max("place").alias("spell_end")
    )
    return materialize(
        lookup(numbered.filter(col("down") == 1), intervals, [*OPERATOR_KEY, "spell"]),
        scratch,
    )


def _prefix_filter_outages(
    outages: DataFrame, min_shared: int, min_overlap: float, scratch: str
) -> DataFrame:
    """Keep the outages that could be the rarest (lowest ``crowd``) that a linked pair shares, with a pruning range.

    Such a pair shares at most ``heavier`` outages, the operator's count in epochs with an equal or higher ``crowd``.
    That count must reach ``min_shared``, and it bounds how many outages one of the two operators can have while
    the other is in service. The ``place`` range from ``stretch_start`` to ``stretch_end`` holds one outage more
    than this bound, so for at least one of the two, the other's service interval cannot cover the range. An
    operator with too few outages has a null range and prunes no candidates.
    """
    frequency_window = Window.partitionBy("operator_id").orderBy(desc("crowd"))
    counts = outages.groupBy("operator_id", "crowd").count()
    counts = counts.select(
        "operator_id", "crowd", F.sum("count").over(frequency_window).alias("heavier")
    )
    prefix = lookup(
        outages,
        counts.filter(col("heavier") >= min_shared),
        ["operator_id", "crowd"],
        "inner",
    )

    range_size = (
        floor(
            try_divide(col("heavier") * (1 + min_overlap), lit(2 * min_overlap)) + 1e-9
        )
        + 1
    )
    max_start = col("career_outages") - range_size + 1
    centred_start = least(
        greatest(col("nth") - floor(range_size / 2), lit(1)), max_start
    )
    start = when(range_size <= col("career_outages"), centred_start)
    prefix = prefix.filter(col("crowd") > 1).withColumns(
        {"first": start, "last": start + range_size - 1}
    )
    for ordinal_col, bound_col in (("first", "stretch_start"), ("last", "stretch_end")):
        bounds = outages.select(
            *OPERATOR_KEY, col("nth").alias(ordinal_col), col("place").alias(bound_col)
        )
        prefix = lookup(
            prefix, bounds, [*OPERATOR_KEY, ordinal_col], spread_nulls_by="place"
        )
    return materialize(prefix, scratch)


def _candidates(prefix: DataFrame) -> DataFrame:
    """Generate pairs that share a prefix outage and pass the service interval filter, shorter history first.

    Operators are first joined to their epoch's distinct service intervals, then only to the members of intervals
    that do not cover their pruning range. Large epochs are split into tiles for both joins. The partition count is
    fixed because Spark would derive it from a join's input, which can be far smaller than its output.
    """
    num_partitions = int(prefix.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def merge_join(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
        return left.repartition(num_partitions, *key).join(
            right.repartition(num_partitions, *key).hint("merge"), key
        )

    num_tiles = ceil(col("crowd") / TILE_OPERATORS)
    member = struct("pages", "operator_id", "twins")
    tile = pmod(xxhash64("operator_id"), num_tiles)
    interval_key = [*EPOCH_KEY, *SERVICE_INTERVAL_COLUMNS, "other_tile"]
    operators = prefix.select(
        *EPOCH_KEY,
        "stretch_start",
        "stretch_end",
        tile.alias("tile"),
        member.alias("one"),
    )
    partners = prefix.select(
        *EPOCH_KEY,
        *SERVICE_INTERVAL_COLUMNS,
        "crowd",
        tile.alias("other_tile"),
        member.alias("other"),
    )
    intervals = (
        partners.drop("other")
        .distinct()
        .select(*interval_key, explode(sequence(lit(0), num_tiles - 1)).alias("tile"))
    )

    covers_range = (col("spell_start") <= col("stretch_start")) & (
        col("spell_end") >= col("stretch_end")
    )
    eligible = merge_join(operators, intervals, [*EPOCH_KEY, "tile"]).filter(
        ~coalesce(covers_range, lit(False))
    )
    pairs = merge_join(eligible, partners, interval_key).filter(
        col("one") != col("other")
    )
    operator = least("one", "other")
    partner = greatest("one", "other")
    return pairs.select(
        operator["operator_id"].alias("operator_id"),
        operator["twins"].alias("twins"),
        partner["operator_id"].alias("partner_id"),
        partner["twins"].alias("partner_twins"),
    ).distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, histories: DataFrame, min_shared: int, min_overlap: float
) -> DataFrame:
    """Keep the pairs that meet ``min_shared`` and ``min_overlap``, comparing their bitmaps page by page."""
    partners = histories.withColumnsRenamed(
        {
            "operator_id": "partner_id",
            "served": "partner_served",
            "down": "partner_down",
        }
    )
    both_served = col("served").bitwiseAND(col("partner_served"))
    both_down = col("down").bitwiseAND(col("partner_down"))
    either_down = col("down").bitwiseOR(col("partner_down")).bitwiseAND(both_served)
    return (
        candidates.join(histories, "operator_id")
        .join(partners, ["partner_id", *PAGE_KEY])
        .groupBy(candidates.columns)
        .agg(
            F.sum(bit_count(both_down)).alias("shared"),
            F.sum(bit_count(either_down)).alias("either"),
        )
        .filter(
            (col("shared") >= min_shared)
            & (col("shared") >= col("either") * min_overlap)
        )
    )


def _expand_group_members(
    profiles: DataFrame, edges: DataFrame, scratch: str
) -> DataFrame:
    """Propagate each representative's degree and connected component to the operators it represents."""
    endpoints = edges.select("operator_id", "partner_twins").union(
        edges.select("partner_id", "twins")
    )
    degrees = (
        endpoints.toDF("delegate", "partners")
        .groupBy("delegate")
        .agg(F.sum("partners").alias("partners"))
    )
    roots = connected_components(
        edges, "operator_id", "partner_id", scratch
    ).withColumnRenamed("node", "delegate")
    members = lookup(
        profiles, degrees.join(roots, "delegate", "left"), ["delegate"]
    ).select(
        "operator_id",
        "outages",
        (col("twins") - 1 + coalesce(col("partners"), lit(0))).alias("ties"),
        coalesce("root", "delegate").alias("group_id"),
    )
    return lookup(
        members,
        members.groupBy("group_id").agg(count("*").alias("group_size")),
        ["group_id"],
    )


def outage_groups(
    events: DataFrame,
    operator_epochs: DataFrame,
    min_shared: int = 3,
    min_overlap: float = 0.5,
) -> DataFrame:
    """Return ``outages``, ``ties`` (direct links), ``group_id`` and ``group_size`` for each operator with an outage.

    Two operators are linked if, over the epochs that both served, they share at least ``min_shared`` outages and
    the Jaccard similarity of their outages is at least ``min_overlap``. Each group is a connected component,
    identified by its lowest operator id.
    """
    check_integer_at_least(1, min_shared=min_shared)
    with scratch_folder(events.sparkSession) as scratch:
        histories = materialize(
            _build_history_bitmaps(events, operator_epochs), scratch
        )
        profiles = materialize(_build_operator_profiles(histories, min_shared), scratch)
        representatives = profiles.filter(
            (col("operator_id") == col("delegate")) & (col("outages") >= min_shared)
        )
        outages = _outages_with_service_intervals(
            histories, representatives.select("operator_id", "pages", "twins"), scratch
        )
        prefix = _prefix_filter_outages(outages, min_shared, min_overlap, scratch)
        edges = materialize(
            _verify_candidate_pairs(
                _candidates(prefix), histories, min_shared, min_overlap
            ),
            scratch,
        )
        return materialize(_expand_group_members(profiles, edges, scratch))
