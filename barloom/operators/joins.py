"""Timestamp joins and skew-resistant joins for keys with high fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.bars import require_time_key
from barloom.operators.columns import aggregate
from barloom.session import fits_broadcast, materialize, get_num_partitions

SALTS_PER_KEY = 64
LINKS_PER_SHARD = 256


def skew_join(
    df: DataFrame, links: DataFrame, join_key: str, spread: str = "ts"
) -> DataFrame:
    """Join a large DataFrame to a narrow ``links`` table whose join key may be heavily skewed.

    An anchor coin is in every watchlist and feeds every model, so a plain join would produce all
    its output rows in one task. To avoid this, each key's rows are salted by a hash of the
    ``spread`` column. The links of a hot key are also salted into shards, each of which gets its
    own copy of the rows.
    """
    links = materialize(links)
    key_counts = aggregate(links, [join_key], {"_links": "count(*)"})
    num_links, max_links_per_key = key_counts.selectExpr(
        "nvl(sum(_links), 0)", "nvl(max(_links), 0)"
    ).first()
    if max_links_per_key <= LINKS_PER_SHARD:
        return _salted_join(df, links, [join_key], spread, num_links)
    salt = (
        f"pmod(xxhash64({', '.join(links.columns)}), ceil(_links / {LINKS_PER_SHARD}))"
    )
    salted_links = materialize(
        links.join(key_counts, join_key).selectExpr(*links.columns, f"{salt} AS _share")
    )
    replicated = _salted_join(
        df,
        salted_links.select(join_key, "_share").distinct(),
        [join_key],
        spread,
        num_links,
    )
    return _salted_join(
        replicated, salted_links, [join_key, "_share"], spread, num_links
    ).drop("_share")


def replicated_join(df: DataFrame, links: DataFrame, join_key: str) -> DataFrame:
    """Join like :func:`skew_join` when ``df`` has one large row per key, which cannot be split.

    The row for a key with n links is first replicated to about sqrt(n) shards. These are
    distributed across tasks, which then produce the remaining copies.
    """
    shard_counts = aggregate(links, [join_key], {"_shares": "ceil(sqrt(count(*)))"})
    salt = f"pmod(xxhash64({', '.join(links.columns)}), _shares) AS _share"
    salted_links = links.join(shard_counts, join_key).selectExpr(*links.columns, salt)
    with_counts = df.join(shard_counts.hint("shuffle_hash"), join_key)
    replicated = with_counts.selectExpr(
        *df.columns, "explode(sequence(0, _shares - 1)) AS _share"
    )
    partitioned = replicated.repartition(
        get_num_partitions(df.sparkSession), join_key, "_share"
    )
    return partitioned.join(
        salted_links.hint("shuffle_hash"), [join_key, "_share"]
    ).drop("_share")


def _salted_join(
    df: DataFrame, links: DataFrame, join_keys: list[str], spread: str, num_links: int
) -> DataFrame:
    """Salt ``df`` and join ``links``, broadcast if small or else replicated per salt and shuffled."""
    salted = df.selectExpr("*", f"pmod(hash({spread}), {SALTS_PER_KEY}) AS _slice")
    partitioned = salted.repartition(
        get_num_partitions(df.sparkSession), *join_keys, "_slice"
    )
    if fits_broadcast(df.sparkSession, num_links):
        return partitioned.join(F.broadcast(links), join_keys).drop("_slice")
    replicated_links = links.selectExpr(
        "*", f"explode(sequence(0, {SALTS_PER_KEY - 1})) AS _slice"
    )
    return partitioned.join(
        replicated_links.hint("merge"), [*join_keys, "_slice"]
    ).drop("_slice")


def left_join_on_time(
    left: DataFrame, right: DataFrame, suffix: str = "_other", time_col: str = "ts"
) -> DataFrame:
    """Left-join on ``time_col``, appending ``suffix`` to conflicting column names in ``right``.

    If ``left`` has no columns, ``right`` is returned unchanged.
    """
    require_time_key(right, time_col)
    if not left.columns:
        return right
    conflicting_columns = set(left.columns) & set(right.columns) - {time_col}
    renamed = right.withColumnsRenamed(
        {name: name + suffix for name in conflicting_columns}
    )
    return left.join(renamed, time_col, "left")
