"""Mix sources to target weights using Poisson resampling.

A source is upsampled if its target share exceeds its share of the corpus, and downsampled
otherwise. Each document's copy count is drawn from a Poisson distribution whose mean is its
source's repetition rate. Sampling evaluates the inverse CDF at a hash of the document id, so it is
deterministic across runs, partitionings and task retries.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import (
    ColumnOrName,
    column,
    hash_to_unit_interval,
    total,
)
from chartloom.llm.identity import identity_hash, with_tiebreak
from chartloom.llm.rows import unwrap_rows, wrap_rows
from chartloom.operators.lookup import lookup
from chartloom.session import shuffle_partitions
from chartloom.workspace import materialize

# Maps a source's name and its size in the corpus to a weight. Weights need not sum to 1.
WeightFunction = Callable[[Column, Column], Column]

# Counts within this many standard deviations of the mean cover all but 1e-16 of the probability.
_POISSON_TAIL_WIDTH = 9
# Maximum number of copies of a document generated per task.
COPIES_PER_TASK = 256


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up weights by source name. ``None`` matches a null source."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("A weight cannot be negative.")
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = F.create_map(
        *(F.lit(item) for entry in named_weights.items() for item in entry)
    )

    def get_weight(source: Column, _size: Column) -> Column:
        weight = F.try_element_at(
            weight_map.cast("map<string, double>"), source.cast("string")
        )
        null_source_weight = F.when(source.isNull(), float(weights.get(None, default)))
        return F.coalesce(null_source_weight, weight, F.lit(float(default)))

    return get_weight


def tempered_weights(temperature: float) -> WeightFunction:
    """Return a function that weights each source by ``size ** (1 / temperature)``.

    A temperature of 1 preserves the corpus proportions, and higher values flatten them.
    """
    if temperature <= 0:
        raise ValueError("The temperature must be positive.")
    return lambda _source, size: F.pow(size, 1 / temperature)


def _compute_repetition_rates(
    df: DataFrame, weights: WeightFunction, epochs: float
) -> DataFrame:
    """Compute the ``repetition_rate`` of each source included in the mix."""
    source, size = F.col("source"), F.col("size")
    sizes_df = materialize(
        df.groupBy(source).agg(total(size).alias("size")), "source-sizes"
    )
    weight = F.when(size > 0, weights(source, size))
    corpus_size, total_weight = sizes_df.agg(total(size), total(weight)).first()
    target_size = F.try_divide(weight, F.lit(total_weight)) * (epochs * corpus_size)
    rate = F.when(size > 0, target_size / size).when(
        weights(source, F.lit(1.0)) > 0, float(epochs)
    )
    rates_df = sizes_df.select(source, rate.alias("repetition_rate"))
    return rates_df.filter(F.col("repetition_rate") > 0)


def _with_poisson_cdf(rates_df: DataFrame) -> DataFrame:
    """Add each source's Poisson ``cdf``, evaluated at ``fewest``, ``fewest + 1``, ... copies.

    Consecutive probabilities differ by a factor of rate / count. They are built from these ratios
    and then normalized, because ``exp(-rate)`` underflows to 0 for large rates.
    """
    rate = F.col("repetition_rate")
    count = F.col("count")
    margin = _POISSON_TAIL_WIDTH * (F.sqrt(rate) + 1)
    counts = F.sequence(
        F.greatest(F.floor(rate - margin), F.lit(0)), F.ceil(rate + margin)
    )
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("count")
    unnormalized_pmf = F.exp(
        F.sum(F.log(rate / F.greatest(count, F.lit(1)))).over(running_window)
    )
    return (
        rates_df.withColumn("count", F.explode(counts))
        .withColumn("odds", unnormalized_pmf)
        .withColumn(
            "at_most",
            F.sum("odds").over(running_window) / F.sum("odds").over(source_window),
        )
        .groupBy("source", "repetition_rate")
        .agg(
            F.min("count").alias("fewest"),
            F.sort_array(F.collect_list("at_most")).alias("cdf"),
        )
    )


def _replicate_documents(df: DataFrame, max_copies: int) -> DataFrame:
    """Explode each document into ``n_copies`` rows, numbered by ``copy_no``."""
    n_copies = F.col("n_copies")
    first_copy = F.col("first_copy")
    batches_df = df.filter(n_copies > 0).withColumn("first_copy", F.lit(0).cast("long"))
    if max_copies > COPIES_PER_TASK:
        starts = F.sequence(
            F.lit(COPIES_PER_TASK), n_copies - 1, F.lit(COPIES_PER_TASK)
        )
        extra_df = df.filter(n_copies > COPIES_PER_TASK).withColumn(
            "first_copy", F.explode(starts)
        )
        n_partitions = shuffle_partitions(df.sparkSession)
        batches_df = batches_df.unionByName(
            extra_df.repartition(n_partitions, "draw", "first_copy")
        )
    copy_numbers = F.sequence(
        first_copy, F.least(first_copy + COPIES_PER_TASK, n_copies) - 1
    )
    return batches_df.withColumn("copy_no", F.explode(copy_numbers))


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    *,
    size: ColumnOrName | None = None,
    epochs: float = 1.0,
    seed: int = 0,
    annotate: bool = True,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Resample documents to match the target source weights and return them in random order.

    Documents with a null source are treated as one source, and sources with weight 0 are dropped.
    Null or negative sizes count as 0. A source of size 0 cannot be reweighted and is repeated
    ``epochs`` times. Each row is sampled independently, including duplicates and rows with a null
    id. Null, empty and long texts are copied unchanged, and empty input produces empty output.
    The copies are shuffled once into evenly sized partitions.

    Args:
        size: The measure the weights apply to, such as a token count. Defaults to document count.
        epochs: The expected size of the mix as a multiple of the corpus.
        annotate: Whether to add the columns below. If false, only the input columns are returned.

    Returns:
        One row per copy, with a zero-based ``copy_no``, the source's ``repetition_rate``, and
        ``shuffle_key``, a number from 0 to 1 by which the rows are sorted across partitions.
    """
    if epochs < 0:
        raise ValueError("The number of epochs cannot be negative.")
    doc_size = (
        F.lit(1.0)
        if size is None
        else F.greatest(column(size).cast("double"), F.lit(0.0))
    )
    wrapped_df = wrap_rows(docs, id=id_column, source=source_column, size=doc_size)
    cdf_df = materialize(
        _with_poisson_cdf(_compute_repetition_rates(wrapped_df, weights, epochs)),
        "poisson",
    )
    max_copies = cdf_df.agg(F.max(F.col("fewest") + F.size("cdf"))).first()[0] or 0

    hashed_df = with_tiebreak(wrapped_df).withColumn("draw", identity_hash(seed))
    quantile = hash_to_unit_interval(F.col("draw"))
    n_copies = F.col("fewest") + F.size(
        F.filter("cdf", lambda cdf_value: cdf_value <= quantile)
    )
    sampled_df = lookup(hashed_df, cdf_df, ["source"], "inner", null_safe=True).select(
        "row", "draw", "repetition_rate", n_copies.alias("n_copies")
    )
    shuffle_key = hash_to_unit_interval(F.xxhash64("draw", "copy_no"))
    copies_df = _replicate_documents(sampled_df, max_copies).withColumn(
        "shuffle_key", shuffle_key
    )

    # The keys are uniformly distributed, so range partitioning needs no sampling pass.
    n_partitions = shuffle_partitions(docs.sparkSession)
    annotation_columns = ["copy_no", "repetition_rate", "shuffle_key"]
    shuffled_df = (
        copies_df.select("row", *annotation_columns)
        .repartitionById(
            n_partitions, (F.col("shuffle_key") * n_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )
    return (
        unwrap_rows(shuffled_df, *annotation_columns)
        if annotate
        else unwrap_rows(shuffled_df)
    )
