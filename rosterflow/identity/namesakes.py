"""Disambiguate people who share a name.

Each name's lines are grouped into *stints* by position, hire date, gender and pay level. Stints
that share a match key, such as hire date or pay, probably belong to one person. Each stint is
linked to the best-supported stint with such a key, unless the two conflict, and each resulting tree
is a career. Because a stint has at most one parent, an outlier line never merges two people, and no
all-pairs comparison is needed. A placeholder name is split into the vacancies it represents.

Two people may both match an earlier stint, so each tree is then validated period by period, and
when two stints conflict, the one with the weaker link is detached. Most names skip this process,
because they have no concurrent positions and no conflicting stints.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.dates import month_number
from rosterflow.functions.numbers import to_number
from rosterflow.functions.people import full_name, gender_code
from rosterflow.functions.text import fold_name
from rosterflow.operators.graphs import connected_components
from rosterflow.operators.joins import lookup_join
from rosterflow.plans.staging import deduplicate_lines
from rosterflow.sources.scratch import materialize
from rosterflow.sources.tables import LINEAGE_COLUMNS

# A value seen in at least this many periods is assumed not to be a typo.
MIN_ESTABLISHED_PERIODS = 2

# Two positions that overlap for this many periods are not a handover or temporary cover.
MIN_CONCURRENT_PERIODS = 3

# Minimum ratio between pay levels. A ratio of about 10 is treated as a misplaced decimal point.
PAY_GAP_RATIO = 1.2

# Pay is bucketed in steps of about 2%, which bounds the distinct values per name and period.
_PAY_BUCKETS_PER_LOG_UNIT = 50

_RAW_POSITION_COLUMNS = ("sucursal", "departamento", "posicion")
_STINT_KEY_COLUMNS = (*_RAW_POSITION_COLUMNS, "gender", "fecha_contratacion", "level")


def split_namesakes(staging: DataFrame) -> DataFrame:
    """Return each line's `career_id` and the number of `careers` that share its name.

    Together, `name` and `career_id` identify a person. The ID is 0 when there is no evidence that
    the name is shared.
    """
    lines = _with_stint(staging)
    stints = _assign_stints_to_careers(lines)
    career_counts = stints.groupBy("name").agg(
        F.count_distinct("career_id").alias("careers")
    )
    labels = lookup_join(
        stints.select("name", "stint", "career_id"), career_counts, ["name"]
    )
    lines = deduplicate_lines(lines, "name", "fecha", "stint")
    return (
        lookup_join(lines, materialize(labels, "labels"), ["name", "stint"])
        .select(*LINEAGE_COLUMNS, "name", "fecha", "career_id", "careers")
        .fillna({"career_id": 0, "careers": 1})
    )


def summarize_namesake_careers(staging: DataFrame) -> DataFrame:
    """Return one row per career for names with multiple careers, for manual review."""
    stints = _assign_stints_to_careers(_with_stint(staging))
    sort_key = F.struct(F.size("periods"), "stint")

    def best_supported_value(column: str) -> Column:
        return F.max_by(column, F.when(F.col(column).isNotNull(), sort_key)).alias(
            column
        )

    careers = stints.groupBy("name", "career_id").agg(
        F.min(F.array_min("periods")).alias("first_period"),
        F.max(F.array_max("periods")).alias("last_period"),
        *map(best_supported_value, ["gender", "hire_date", "sucursal", "posicion"]),
    )
    career_counts = careers.groupBy("name").agg(F.count("*").alias("careers"))
    return lookup_join(
        careers, career_counts.filter(F.col("careers") > 1), ["name"], "inner"
    )


def _hash_columns(*columns: str) -> Column:
    return F.xxhash64(
        *(F.coalesce(F.col(name).cast("string"), F.lit("\0")) for name in columns)
    )


def _pay_bucket() -> Column:
    return F.round(F.log("sueldo_nominal") * _PAY_BUCKETS_PER_LOG_UNIT)


def _find_pay_level_boundaries(lines: DataFrame) -> DataFrame:
    """Find boundaries (`cuts`) between sustained concurrent pay levels per name and position."""
    low = F.col("low")
    high = F.get("steps", F.col("place") + 1)
    pay_ratio = F.exp((high - low) / _PAY_BUCKETS_PER_LOG_UNIT)
    gaps = (
        lines.groupBy("seat", "fecha")
        .agg(F.sort_array(F.collect_set(_pay_bucket())).alias("steps"))
        .filter(F.size("steps") > 1)
        .select("*", F.posexplode("steps").alias("place", "low"))
        .filter((pay_ratio >= PAY_GAP_RATIO) & ~pay_ratio.between(9.5, 10.5))
        .groupBy("seat", "low", high.alias("high"))
        .count()
        .filter(F.col("count") >= MIN_CONCURRENT_PERIODS)
    )
    return gaps.groupBy("seat").agg(
        F.collect_set((low + F.col("high")) / 2).alias("cuts")
    )


def _with_stint(staging: DataFrame) -> DataFrame:
    """Add `name`, `gender`, pay `level` (within the name and position) and `stint` to each line."""
    gender = F.nullif(gender_code(F.col("genero")), F.lit("N"))
    lines = staging.withColumns({"name": full_name(), "gender": gender})
    lines = lines.withColumn("seat", _hash_columns("name", *_RAW_POSITION_COLUMNS))
    pay_level = F.coalesce(
        F.array_size(F.filter("cuts", lambda boundary: boundary < _pay_bucket())),
        F.lit(0),
    )
    with_boundaries = lookup_join(
        lines, materialize(_find_pay_level_boundaries(lines), "cuts"), ["seat"]
    )
    return with_boundaries.withColumn("level", pay_level).withColumn(
        "stint", _hash_columns(*_STINT_KEY_COLUMNS)
    )


def _aggregate_stints(lines: DataFrame) -> DataFrame:
    """Return one row per stint with its `periods`, pay range and normalized position.

    The size of `periods` is bounded by the number of calendar months.
    """
    positive_pay = F.when(F.col("sueldo_nominal") > 0, F.col("sueldo_nominal"))
    branch = F.coalesce(to_number(F.col("sucursal")).cast("string"), F.col("sucursal"))
    return (
        lines.groupBy("name", "stint", *_STINT_KEY_COLUMNS)
        .agg(
            F.collect_set("fecha").alias("periods"),
            F.min(positive_pay).alias("lowest_pay"),
            F.max(positive_pay).alias("highest_pay"),
        )
        .withColumnRenamed("fecha_contratacion", "hire_date")
        .withColumns(
            {
                "branch": branch,
                "department": fold_name(F.col("departamento")),
                "title": fold_name(F.col("posicion")),
            }
        )
    )


def _match_keys() -> Column:
    """Hash the attributes that one person's stints tend to share, strongest match key first."""

    def hash_key(kind: str, *parts: Column | str) -> Column:
        return F.xxhash64(F.lit(kind), *parts)

    position_cols = ["branch", "department", "title", "level"]
    pay_cols = [F.col("highest_pay"), F.col("lowest_pay")]
    return F.array(
        F.when(
            F.col("hire_date").isNotNull(),
            hash_key("hired into", "hire_date", *position_cols),
        ),
        *(hash_key("paid in", amount, *position_cols) for amount in pay_cols),
        hash_key("post", *position_cols),
        F.when(F.col("hire_date").isNotNull(), hash_key("hired", "hire_date")),
        *(F.when(amount.isNotNull(), hash_key("paid", amount)) for amount in pay_cols),
        hash_key("office", "branch", "department"),
        hash_key("handover", month_number(F.array_min("periods"))),
        hash_key("handover", month_number(F.array_max("periods")) + 1),
        hash_key("title", "title"),
        hash_key("name"),
    )


def _are_different_people(stint: Column, other: Column) -> Column:
    """Check whether two stints must belong to different people.

    Stints in the same position must overlap and differ in hire date, gender or pay level;
    sequential stints are just a corrected record or a raise. For different positions, any of these
    is enough: a hire date or gender conflict, a payment before the other's hire date, or a long
    overlap. The overlap is allowed if a shared branch and hire date indicate a second position.
    """

    def fields_match(*fields: str) -> Column:
        return F.struct(*(stint[f] for f in fields)) == F.struct(
            *(other[f] for f in fields)
        )

    def field_differs(field: str) -> Column:
        return (stint[field] != other[field]).eqNullSafe(True)

    both_established = (
        F.least(F.size(stint["periods"]), F.size(other["periods"]))
        >= MIN_ESTABLISHED_PERIODS
    )
    paid_before_hired = other["hire_date"].between(
        F.date_add(F.array_min(stint["periods"]), 1), F.array_min(other["periods"])
    )
    has_conflict = both_established & (
        field_differs("hire_date") | field_differs("gender")
    )
    overlap_count = F.size(F.array_intersect(stint["periods"], other["periods"]))
    is_second_position = (
        fields_match("hire_date", "branch") & stint["hire_date"].isNotNull()
    )
    has_concurrent_conflict = (has_conflict | field_differs("level")) & (
        overlap_count >= MIN_ESTABLISHED_PERIODS
    )
    return F.when(
        fields_match("branch", "department", "title"), has_concurrent_conflict
    ).otherwise(
        has_conflict
        | (both_established & paid_before_hired.eqNullSafe(True))
        | ((overlap_count >= MIN_CONCURRENT_PERIODS) & ~is_second_position)
    )


def _with_group_representative(
    stints: DataFrame, group_cols: list[str], priority: Column | None = None
) -> DataFrame:
    """Add the group's representative stint (`leader`) and a conflict flag (`stranger`).

    The representative defaults to the best-supported stint. Its own row is excluded.
    """
    sort_key = F.struct(F.lit(0) if priority is None else priority, "own")
    representatives = stints.groupBy(*group_cols).agg(
        F.max(sort_key)["own"].alias("leader")
    )
    pairs = lookup_join(stints, representatives, group_cols).filter(
        F.col("own.stint") != F.col("leader.stint")
    )
    return pairs.withColumn(
        "stranger", _are_different_people(F.col("own"), F.col("leader"))
    )


def _find_conflicting_stints(
    stints: DataFrame, group_cols: list[str], priority: Column | None = None
) -> DataFrame:
    """Return established stints that conflict with a representative of their group, chosen per
    period, among the stints with a gender, and among those with a hire date.
    """
    populated_fields = [
        F.when(F.col(field).isNotNull(), field) for field in ("gender", "hire_date")
    ]
    blocking_keys = F.array_compact(
        F.concat(F.col("periods").cast("array<string>"), F.array(*populated_fields))
    )
    established = stints.filter(F.size("periods") >= MIN_ESTABLISHED_PERIODS)
    exploded = established.withColumn("occasion", F.explode(blocking_keys))
    conflicts = _with_group_representative(
        exploded, [*group_cols, "occasion"], priority
    ).filter("stranger")
    return conflicts.select("name", "stint").distinct()


def _find_parent_stints(stints: DataFrame) -> DataFrame:
    """Link each stint to the compatible `parent` with the strongest shared match key, if any."""
    match_keys = stints.select(
        "name", "own", F.posexplode(_match_keys()).alias("rank", "trait")
    ).dropna()
    return (
        _with_group_representative(match_keys, ["name", "trait"])
        .filter(~F.col("stranger"))
        .groupBy("name", "own.stint")
        .agg(
            F.min_by("leader.stint", "rank").alias("parent"),
            F.min("rank").alias("looseness"),
        )
    )


def _with_career_id(stints: DataFrame, parent_links: DataFrame) -> DataFrame:
    parent = F.struct("name", F.col("parent").alias("stint"))
    edges = parent_links.select(F.struct("name", "stint").alias("a"), parent.alias("b"))
    components = connected_components(edges).select("node.*", "component.stint")
    components = components.toDF("name", "stint", "career_id")
    joined = stints.join(components, ["name", "stint"], "left")
    return materialize(
        joined.withColumn("career_id", F.coalesce("career_id", "stint")), "careers"
    )


def _assign_stints_to_careers(lines: DataFrame) -> DataFrame:
    """Return the stints of potentially shared names, each with its `career_id`."""
    period_count = F.size("periods")
    join_keys = ["name", "stint"]
    # Structs compare field by field, so the maximum is the best-supported stint.
    summary = F.struct(
        (
            F.col("hire_date").isNotNull() & (period_count >= MIN_ESTABLISHED_PERIODS)
        ).alias("dated"),
        (F.col("gender").isNotNull() & (period_count >= MIN_ESTABLISHED_PERIODS)).alias(
            "gendered"
        ),
        period_count.alias("length"),
        *[
            "stint",
            "periods",
            "hire_date",
            "gender",
            "branch",
            "department",
            "title",
            "level",
        ],
    )
    stints = materialize(_aggregate_stints(lines), "stints").withColumn("own", summary)
    conflicts = _with_group_representative(
        stints.filter(period_count >= MIN_ESTABLISHED_PERIODS), ["name"]
    ).filter("stranger")
    ambiguous_names = (
        conflicts.select(*join_keys)
        .union(_find_conflicting_stints(stints, ["name"]))
        .select("name")
    )
    stints = lookup_join(
        stints,
        materialize(ambiguous_names.distinct(), "contested"),
        ["name"],
        "left_semi",
    )
    stints = materialize(stints, "stints")

    parent_links = materialize(_find_parent_stints(stints), "attachments")
    careers = _with_career_id(stints, parent_links)
    link_strength = -F.coalesce("looseness", F.lit(-1))
    detached = _find_conflicting_stints(
        careers.join(parent_links, join_keys, "left"),
        ["name", "career_id"],
        link_strength,
    )
    detached = materialize(detached, "loose")
    if detached.isEmpty():
        return careers
    rebuilt_links = _find_parent_stints(stints.join(detached, join_keys, "left_semi"))
    valid_links = parent_links.join(detached, join_keys, "left_anti")
    return _with_career_id(stints, valid_links.unionByName(rebuilt_links))
