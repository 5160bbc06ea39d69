"""Mix sources to target weights, interleaved so that any contiguous range approximates those weights.

Each source's documents are shuffled, concatenated for as many epochs as needed, and split into blocks with a fixed
word count. Blocks are scheduled with the van der Corput sequence, a low-discrepancy sequence on the unit interval.
Each point maps to a source through the cumulative weights, and a source's n-th point gives the slot of its n-th
block. All steps are deterministic Spark expressions, and no source is ever collected into a single task.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from pitchfeed.llm.documents import (
    KEY,
    SPACE,
    WORD,
    deduplicate_by_key,
    key_columns,
    restore_columns,
    join_list_columns,
)
from pitchfeed.llm.steps import store, with_exclusive_prefix_sum
from pitchfeed.operators.columns import evaluate_once
from pitchfeed.operators.groups import salted_join
from pitchfeed.session import get_parallelism

_CELLS_PER_STRIPE = 256


class MixConfig(NamedTuple):
    """Configuration for a data mix.

    ``weights`` is a DataFrame of ``source, weight``, or a list assigned cyclically to the sources sorted by name, nulls
    last. The mix has ``volume`` times the word count of the corpus. Each source is capped at ``max_repeats`` times its
    own word count, and any shortfall is redistributed among the other sources by weight.
    """

    weights: DataFrame | Sequence[float]
    volume: float = 1.0
    max_repeats: float = 2.0
    block_words: int = 2048
    seed: int = 0


class MixPlan(NamedTuple):
    """The DataFrames that describe a mix. ``place`` identifies an input row and ``source_no`` a source.

    ``documents`` has ``place, doc_id, KEY, source, source_no, size, source_size, target``. ``pieces`` has
    ``slot, offset, place, KEY, source_no, epoch, first_word, words`` and maps each word range of a document to an
    offset in a block. Blocks are read in slot order; slot numbers are not contiguous.
    """

    documents: DataFrame
    pieces: DataFrame


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan the mix from document sizes, measured in words delimited by ASCII whitespace.

    Each source contributes its target rounded to whole words, so its last document is truncated and its last block may
    be short. Every document is sampled once before any is repeated. The result is independent of input partitioning.

    A null text has size 0 and is never sampled. A null source is treated as a regular source, and a source without a
    positive weight contributes nothing. Every row counts as a document, even if its id is null or duplicated. Other
    columns are ignored, and empty input produces an empty mix.
    """
    size = zeroifnull(regexp_count("text", lit(WORD))).cast("bigint")
    source = col("source").cast("string")
    doc_sizes = docs.select(
        "doc_id", *key_columns(), source, _source_key(source), size.alias("size")
    )
    doc_sizes = store(
        doc_sizes.withColumn("place", monotonically_increasing_id()), "sizes"
    )
    sources = store(_compute_quotas(doc_sizes, config), "quotas")
    documents = salted_join(doc_sizes, sources, "source_key", spread_by="place")
    blocks = _split_into_blocks(documents, config).join(
        _schedule_blocks(sources), ["source_no", "block"]
    )
    return MixPlan(
        documents.select(
            "place",
            "doc_id",
            *KEY,
            "source",
            "source_no",
            "size",
            "source_size",
            "target",
        ),
        blocks.select(
            "slot", "offset", "place", *KEY, "source_no", "epoch", "first_word", "words"
        ),
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return the plan's ``documents`` with ``taken``, the number of words sampled from each, including repeats."""
    word_counts = plan.pieces.groupBy("place").agg(F.sum("words").alias("taken"))
    return plan.documents.join(word_counts, "place", "left").fillna(0, "taken")


def materialize_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix, with one row per piece holding its document's columns and its slice of the text.

    Adds ``slot, offset, epoch, first_word, words`` as in :class:`MixPlan`, overwriting any columns with those names.
    Rows with the same id, text and source all take their remaining columns from one of those rows.
    """
    plan = plan_mix(docs, config)
    piece_cols = ["slot", "offset", "epoch", "first_word", "words"]
    piece_lists = plan.pieces.groupBy("place").agg(
        collect_list(struct(*piece_cols)).alias("pieces")
    )
    sampled_docs = plan.documents.join(piece_lists, "place").select(
        *KEY, _source_key(col("source")), "pieces"
    )
    unique_docs = deduplicate_by_key(
        docs, source_key=_source_key(col("source").cast("string"))
    )
    words = regexp_extract_all("text", lit(f"{WORD}{SPACE}*"), 0)
    pieces = evaluate_once(
        join_list_columns(unique_docs, sampled_docs, [*KEY, "source_key"], "inner"),
        "all_words",
        words,
    )

    def with_piece_text(piece: Column) -> Column:
        piece_words = F.slice(
            "all_words",
            (piece["first_word"] + 1).cast("int"),
            piece["words"].cast("int"),
        )
        return piece.withField("text", array_join(piece_words, ""))

    exploded = pieces.select(
        *unique_docs.drop("text").columns, inline(transform("pieces", with_piece_text))
    )
    return exploded.select(*restore_columns(docs, lit(True), piece_cols))


def van_der_corput(index: Column, bits: int) -> Column:
    """Return point ``index`` of the base-2 sequence scaled by ``2 ** bits``, which is the bit-reversed index."""
    reversed_bits = [
        shiftleft(shiftright(index, bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    ]
    return sum(reversed_bits, lit(0).cast("bigint"))


def _source_key(source: Column) -> Column:
    """Build a non-null join key that sorts in source order, nulls last."""
    return coalesce(concat(lit("0"), source), lit("1")).alias("source_key")


def _compute_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's index, size, ``target``, word ``quota`` and number of ``blocks``."""
    totals = doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    numbered = with_exclusive_prefix_sum(
        totals, "source_no", lit(1), order=["source_key"]
    )
    if isinstance(config.weights, DataFrame):
        source_weights = config.weights.groupBy(_source_key(col("source"))).agg(
            F.sum("weight").alias("weight")
        )
        weighted = numbered.join(source_weights, "source_key", "left")
    else:
        cycle = array(*[lit(float(weight)) for weight in config.weights])
        weighted = numbered.withColumn(
            "weight", get(cycle, (col("source_no") % len(config.weights)).cast("int"))
        )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    limit = col("source_size") * float(config.max_repeats)
    sources = store(weighted.withColumns({"weight": weight, "limit": limit}), "weights")

    target = least("limit", col("weight") * _words_per_weight(sources, config.volume))
    quota = least(F.round(target).cast("bigint"), floor("limit"))
    num_blocks = ceil(quota / config.block_words)
    return sources.withColumns({"target": target, "quota": quota, "blocks": num_blocks})


def _words_per_weight(sources: DataFrame, volume: float) -> float:
    """Find the words per unit weight by water-filling: raise it until uncapped sources cover the others' shortfall."""
    rate = 0.0
    while True:
        is_capped = col("weight") * rate > col("limit")
        corpus_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("limit"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_rate = (
            (volume * corpus_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _split_into_blocks(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Shuffle each source's documents and split them into pieces at block boundaries, up to the source's quota."""
    eligible = documents.filter((col("size") > 0) & (col("quota") > 0))
    epochs = sequence(lit(0), expr("int((quota - 1) div source_size)"))
    doc_epochs = eligible.select(
        "place", *KEY, "source_no", "size", "quota", explode(epochs).alias("epoch")
    )
    hashed = doc_epochs.withColumn("lot", xxhash64(lit(config.seed), "epoch", *KEY))
    packed = with_exclusive_prefix_sum(
        hashed,
        "start",
        col("size"),
        by=["source_no"],
        order=["epoch", "lot", *KEY, "place"],
    )

    start = col("start")
    length = int(config.block_words)
    within_quota = packed.filter(start < col("quota")).withColumn(
        "end", least(start + col("size"), "quota")
    )
    pieces = within_quota.withColumn(
        "block", explode(expr(f"sequence(start div {length}, (end - 1) div {length})"))
    )
    block_start = col("block") * length
    piece_start = greatest(start, block_start)
    num_words = least("end", block_start + length) - piece_start
    return pieces.withColumns(
        {
            "offset": piece_start - block_start,
            "first_word": piece_start - start,
            "words": num_words,
        }
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign each block a slot, returning ``source_no, block, slot``.

    The unit interval is divided into ``2 ** bits`` equal cells, and each source is weighted by one cell per block.
    The first ``2 ** bits`` points hit every cell once, so each source gets exactly as many slots as it has blocks.
    """
    spark = sources.sparkSession
    active_sources = sources.filter(col("blocks") > 0).select("source_no", "blocks")
    cumulative = with_exclusive_prefix_sum(
        active_sources, "first_cell", col("blocks"), order=["source_no"]
    )
    stripes_expr = f"sequence(first_cell div {_CELLS_PER_STRIPE}, (first_cell + blocks - 1) div {_CELLS_PER_STRIPE})"
    source_stripes = cumulative.withColumn("stripe", explode(expr(stripes_expr)))

    bits = ((active_sources.agg(F.sum("blocks")).first()[0] or 1) - 1).bit_length()
    slots = spark.range(2**bits, numPartitions=get_parallelism(spark)).toDF("slot")
    points = slots.withColumn("cell", van_der_corput(col("slot"), bits))
    candidates = points.withColumn(
        "stripe", expr(f"cell div {_CELLS_PER_STRIPE}")
    ).join(source_stripes, "stripe")
    assigned = candidates.filter(
        (col("cell") - col("first_cell")).between(0, col("blocks") - 1)
    )
    return with_exclusive_prefix_sum(
        assigned.select("source_no", "slot"),
        "block",
        lit(1),
        by=["source_no"],
        order=["slot"],
    )
