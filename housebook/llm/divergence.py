"""Measure how each source's term distribution diverges from its language and from other sources.

A *group* is the set of documents with the same language and source. A term's smoothed *proportion*
in a group or language is an integer in parts per billion. The divergence of proportions p and q is
the triangular discrimination (p - q)^2 / (p + q), rounded down. There is no floating-point
rounding, so ties are exact.

A term's divergence depends only on its group count and language count. Each group's terms are
therefore bucketed by those two counts into *cells*, which are far fewer than the terms. Divergence
is computed per cell, cells with equal values are merged, and their cumulative term counts give the
ranks. Only the top-ranked cells are expanded back into terms.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from housebook.llm.batches import iter_rows
from housebook.llm.rows import text_or_empty
from housebook.llm.words import build_translation_table
from housebook.operators.joins import join_lookup, join_materialized
from housebook.operators.ordering import top_per_group
from housebook.sources.scratch import materialize, materialize_with_cleanup

MIN_DOCUMENTS = 10
TOP_TERMS = 10

_SCALE = 10**9
_SMOOTHING = 2
_GROUP_KEY = ["lang", "source"]
_CELL_KEY = [*_GROUP_KEY, "count", "lang_count"]
_LETTERS_TRANSLATION_TABLE = build_translation_table()
# A task flushes its partial counts once it has buffered more than this many entries.
_HELD_COUNTS = 1_000_000


def _smoothed_proportion(count: Column, total: Column) -> Column:
    """Compute a smoothed proportion, using a decimal to avoid long overflow on large corpora."""
    scaled = (count + _SMOOTHING).cast("decimal(20, 0)") * _SCALE
    return 1 + F.call_function("div", scaled, F.greatest(total, F.lit(1)))


def _divergence(p: str, q: str) -> Column:
    diff = F.col(p) - F.col(q)
    return F.call_function("div", diff * diff, F.col(p) + F.col(q))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one task's partial term and document frequencies for each group."""
    counters = defaultdict(lambda: (Counter(), Counter()))
    n_buffered = 0

    def flush() -> Iterator[pa.RecordBatch]:
        while counters:
            group, (term_freqs, doc_freqs) = counters.popitem()
            columns = {
                name: pa.repeat(value, len(doc_freqs))
                for name, value in zip(_GROUP_KEY, group)
            }
            columns["term"] = list(term_freqs)
            columns["count"] = list(term_freqs.values())
            columns["documents"] = list(map(doc_freqs.get, term_freqs))
            yield pa.record_batch(columns)

    for lang, source, data in iter_rows(batches):
        if terms := data.translate(_LETTERS_TRANSLATION_TABLE).split():
            term_freqs, doc_freqs = counters[lang, source]
            term_freqs.update(terms)
            n_buffered += len(term_freqs) - len(doc_freqs)
            doc_freqs.update(set(terms))
        if n_buffered > _HELD_COUNTS:
            yield from flush()
            n_buffered = 0
    yield from flush()


def _aggregate_term_counts(
    documents: DataFrame, min_documents: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nonzero counts of vocabulary terms per group, and the totals for every group.

    Partial counts are shuffled once, by term. That one shuffle yields both the group counts and the
    vocabulary, and leaves at most one row per source for each term in a language.
    """
    group_cols = [text_or_empty(name).alias(name) for name in _GROUP_KEY]
    texts = documents.select(*group_cols, text_or_empty().cast("binary").alias("data"))
    schema = "lang string, source string, term binary, count long, documents long"
    partial_counts = texts.mapInArrow(_count_terms, schema).repartition("term", "lang")
    term_window = Window.partitionBy("term", "lang")
    group_counts = partial_counts.groupBy("term", *_GROUP_KEY).agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )
    lang_stats = {
        "lang_count": F.sum("count").over(term_window),
        "documents": F.sum("documents").over(term_window),
        "is_first": F.col("source") == F.min("source").over(term_window),
    }
    frequent_terms = group_counts.withColumns(lang_stats).filter(
        F.col("documents") >= min_documents
    )
    counts = materialize(frequent_terms.drop("documents"))

    languages = counts.filter("is_first").groupBy("lang")
    languages = languages.agg(
        F.count("*").alias("vocabulary"), F.sum("lang_count").alias("lang_total")
    )
    zero_counts = documents.select(*group_cols, F.lit(0).alias("count"))
    grouped = counts.select(zero_counts.columns).union(zero_counts).groupBy(_GROUP_KEY)
    groups = join_lookup(
        grouped.agg(F.sum("count").alias("total")), languages, ["lang"], "left"
    )
    pseudocounts = _SMOOTHING * F.col("vocabulary")
    smoothed = groups.fillna(0).withColumns(
        {c: F.col(c) + pseudocounts for c in ("total", "lang_total")}
    )
    return counts, materialize(
        smoothed.withColumn("p_absent", _smoothed_proportion(F.lit(0), F.col("total")))
    )


def _with_proportions(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the group totals and ``p``, the smoothed proportion of ``count`` in the group."""
    joined = join_materialized(counts, groups, _GROUP_KEY)
    return joined.withColumn("p", _smoothed_proportion(F.col("count"), F.col("total")))


def _rank_distinctive_terms(
    counts: DataFrame, cells: DataFrame, top_terms: int
) -> DataFrame:
    """Return each group's most overrepresented terms, ranking cells before expanding to terms."""
    overrepresented = (
        cells.withColumn(
            "q", _smoothed_proportion(F.col("lang_count"), F.col("lang_total"))
        )
        .filter(F.col("p") > F.col("q"))
        .select(*_CELL_KEY, "terms", _divergence("p", "q").alias("value"))
    )
    value_counts = overrepresented.groupBy(*_GROUP_KEY, "value").agg(
        F.sum("terms").alias("terms")
    )
    # Each value has at least one term, so only the highest ``top_terms`` values can qualify.
    top_values = top_per_group(value_counts, _GROUP_KEY, [F.desc("value")], top_terms)
    rank_offset = F.sum("terms").over(
        Window.partitionBy(_GROUP_KEY).orderBy("place")
    ) - F.col("terms")
    qualifying_values = top_values.select(
        *_GROUP_KEY, "value", rank_offset.alias("ahead")
    )
    qualifying_values = qualifying_values.filter(F.col("ahead") < top_terms)
    top_cells = join_lookup(overrepresented, qualifying_values, [*_GROUP_KEY, "value"])
    candidate_terms = join_lookup(counts, top_cells, _CELL_KEY)
    top_per_value = top_per_group(
        candidate_terms, [*_GROUP_KEY, "value"], [F.col("term")], top_terms
    )
    rank = (F.col("ahead") + F.col("place")).cast("int").alias("rank")
    ranked = top_per_value.select(
        *_GROUP_KEY, F.col("term").cast("string").alias("item"), "value", rank
    )
    return ranked.filter(F.col("rank") <= top_terms)


def _compute_pairwise_divergence(
    counts: DataFrame, cells: DataFrame, groups: DataFrame
) -> DataFrame:
    """Compute the divergence of each pair of sources in a language over its full vocabulary.

    Absent terms have no rows, so the sum uses inclusion-exclusion. The baseline assumes that both
    sources lack every term. Each source's cells then correct for the terms it contains, and a final
    correction covers the terms present in both.
    """
    right_names = {"source": "item", "p": "q", "p_absent": "q_absent"}
    source, item = F.col("source"), F.col("item")
    right_groups = groups.select(*_GROUP_KEY, "p_absent").withColumnsRenamed(
        right_names
    )
    baseline = _divergence("p_absent", "q_absent")
    single_delta = _divergence("p", "q_absent") - baseline
    shared_delta = _divergence("p", "q") - _divergence("p_absent", "q") - single_delta

    histogram = cells.groupBy(*_GROUP_KEY, "p", "p_absent").agg(
        F.sum("terms").alias("terms")
    )
    proportions = _with_proportions(counts, groups).select(
        *_GROUP_KEY, "term", "p", "p_absent"
    )
    shared_terms = proportions.join(
        proportions.withColumnsRenamed(right_names).hint("merge"), ["lang", "term"]
    )
    components = [
        (
            join_materialized(groups, right_groups, ["lang"]),
            source < item,
            F.col("vocabulary") * baseline,
        ),
        (
            join_materialized(histogram, right_groups, ["lang"]),
            source != item,
            F.col("terms") * single_delta,
        ),
        (shared_terms, source < item, shared_delta),
    ]
    pair = F.least(source, item).alias("source"), F.greatest(source, item).alias("item")
    contributions = (
        df.filter(cond).select("lang", *pair, expr.alias("value"))
        for df, cond, expr in components
    )
    grouped = reduce(DataFrame.union, contributions).groupBy(*_GROUP_KEY, "item")
    reversed_pair = F.struct(item.alias("source"), source.alias("item"))
    symmetric_pairs = grouped.agg(F.sum("value").alias("value")).select(
        "lang", F.inline(F.array(F.struct(source, item), reversed_pair)), "value"
    )
    rank_window = Window.partitionBy(_GROUP_KEY).orderBy(F.desc("value"), "item")
    return symmetric_pairs.withColumn("rank", F.row_number().over(rank_window))


def audit_sources(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Compare the term distributions of the sources within each language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's
    vocabulary is the terms that occur in at least ``min_documents`` of its documents. Where ``part``
    is 'pair', the items are the language's other sources and ``value`` is the divergence summed over
    the vocabulary. Where it is 'term', the items are the ``top_terms`` terms most overrepresented in
    the source relative to its language, by divergence. ``rank`` starts at 1 and orders by descending
    value, with ties broken in UTF-8 order.

    A null text, language or source is treated as ''. A source with no vocabulary terms is still
    compared, and a language with an empty vocabulary has values of 0. Duplicate rows are each
    counted, texts are never truncated, other columns are ignored, and empty input gives empty output.
    """

    def build_audit() -> DataFrame:
        counts, groups = _aggregate_term_counts(documents, min_documents)
        cells = counts.groupBy(_CELL_KEY).agg(F.count("*").alias("terms"))
        cells = materialize(_with_proportions(cells, groups))
        pairs = _compute_pairwise_divergence(counts, cells, groups).withColumn(
            "part", F.lit("pair")
        )
        terms = _rank_distinctive_terms(counts, cells, top_terms).withColumn(
            "part", F.lit("term")
        )
        return pairs.unionByName(terms).select(
            *_GROUP_KEY, "part", "item", "value", "rank"
        )

    return materialize_with_cleanup(documents.sparkSession, build_audit)
