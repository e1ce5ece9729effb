"""Line-level audits: resubmitted copies and reversal pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxclaims import schemas as S


def _line_digest() -> Column:
    """SHA-256 of the eleven raw claim fields, each with its length before it; a null has none."""
    fields = [F.concat(F.coalesce(F.length(c).cast("string"), F.lit("")), F.lit(":"), F.coalesce(c, F.lit(""))) for c in S.RAW_COLUMNS]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def resubmitted_claims(raw: DataFrame) -> DataFrame:
    """Lines equal to an earlier line in all eleven raw claim fields (null equals null),
    with the smallest claim_seq of their copies.

    Lines are compared by a digest of their fields, so only 32 bytes of a line
    and its claim_seq are shuffled. The first copy per digest is found with an
    aggregate (partial aggregation shrinks a large group of copies on every
    task); lines then meet it through an equi-join, which adaptive execution
    splits when one group of copies is very large.
    """
    lines = raw.select("claim_seq", _line_digest().alias("digest"))
    firsts = (
        lines.groupBy("digest")
        .agg(F.min("claim_seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"))
        .where("copies >= 2")
        .select("digest", "first_seq")
    )
    return lines.join(firsts, "digest").where("claim_seq > first_seq").select("claim_seq", "first_seq")


# Consecutive claim_seq values that share one block of the reversal search;
# a window never holds more rows than this, however large a group of keys is.
SEQ_BLOCK = 1 << 20


def reversal_matching(claims: DataFrame, block: int = SEQ_BLOCK) -> DataFrame:
    """Each accepted line with negative quantity, paired with the latest earlier
    accepted line of the same member, exact product code and fill date whose
    quantity and days are its exact negation (null when there is none).

    Reversals are keyed by their negated amounts and originals by their own,
    so both meet under one key; no pairs are formed. The latest earlier
    original is a prefix maximum over claim_seq, split in two levels so a key
    holding a large share of all lines is never gathered in one task:

    1. within each block of `block` consecutive claim_seq values, a running
       maximum over the block's rows of the key;
    2. across blocks, a running maximum over one pre-aggregated row per
       (key, block), joined back to the reversals' blocks.
    """
    key = ["memberNumber", "productId", "fillDate", "_q", "_d"]
    rev = F.col("quantity") < 0
    rows = claims.where(F.col("quantity") != 0).select(
        "memberNumber", "productId", "fillDate",
        F.when(rev, -F.col("quantity")).otherwise(F.col("quantity")).alias("_q"),
        F.when(rev, -F.col("daysSupply")).otherwise(F.col("daysSupply")).alias("_d"),
        "claim_seq",
        F.floor(F.col("claim_seq") / F.lit(block)).cast("bigint").alias("_blk"),
        rev.alias("_rev"),
    )
    original_seq = F.when(~F.col("_rev"), F.col("claim_seq"))
    running = Window.partitionBy(*key, "_blk").orderBy("claim_seq").rowsBetween(Window.unboundedPreceding, -1)
    within = (
        rows.select(*key, "_blk", "claim_seq", "_rev", F.max(original_seq).over(running).alias("_in_block"))
        .where(F.col("_rev"))
    )
    # One row per (key, block) holding a line: the block's greatest original
    # (partial aggregation absorbs a hot key before the shuffle), then the
    # greatest one over all earlier blocks of the key.
    block_rows = rows.groupBy(*key, "_blk").agg(F.max(original_seq).alias("_m"))
    earlier = Window.partitionBy(*key).orderBy("_blk").rangeBetween(Window.unboundedPreceding, -1)
    before = block_rows.select(
        *[F.col(c).alias(f"_b{c}") for c in key + ["_blk"]], F.max("_m").over(earlier).alias("_before")
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_b{c}")) for c in key + ["_blk"]]
    return within.join(before, cond, "left").select(
        "claim_seq", F.greatest("_in_block", "_before").alias("matched_seq")
    )
