"""Document quality by co-training a classifier of the text with one of the page's metadata."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import schema_of, stored
from cartwheel.llm.words import VISIBLE, group_counts, small_batches, word_blocks

#: What the text view knows of a document, from its words alone.
TEXT_VIEW = ["words", "distinct_words", "top_word", "repeats", "word_length", "long_words", "capitals"]
#: What the metadata view knows: where a page comes from, its size, and how it is laid out.
PAGE_VIEW = ["size", "lines", "line_length", "symbols", "digits", "separators", "source_quality", "lang_quality"]

_STATS = [*TEXT_VIEW, *PAGE_VIEW[:6]]


def score_quality(docs: DataFrame, labels: DataFrame, rounds: int = 2, confident: float = 0.97, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """Score every document from 0 to 1 for how likely its quality label is 1.

    Two classifiers see different sides of a document: the statistics of its words, and the
    page's source, language, size and layout. In each round both learn from the labelled documents
    and from those that the other one was sure of. In the end the two are weighed by a regression on the
    labelled documents, which calibrates their sum. All documents take part in every round.

    Returns the id, `text_score`, `page_score` and `score` for each row. Null texts count as
    empty, a null source or language as one of its own, and labels without an id or value are left
    out. Without both labels every score is the share of label 1.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna().groupBy("id").agg(F.max("label").alias("label"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"), F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"))
    stats = rows.mapInArrow(_statistics, schema_of([rows.schema[x] for x in ("id", "source", "lang")], ", ".join(f"{x} double" for x in _STATS)))
    table = stored(stats.join(known, "id", "left"), "quality-statistics")
    total = table.agg(F.avg("label"), F.count_distinct("label")).first()
    share = total[0] if total[0] is not None else 0.5
    if total[1] < 2:
        return table.select(F.col("id").alias(id_col), *(F.lit(float(share)).alias(x) for x in ("text_score", "page_score", "score")))
    for name in ("source", "lang"):
        # Smoothed, so that a source with few labels is near the average.
        rate = table.groupBy(name).agg(((F.coalesce(F.sum("label"), F.lit(0.0)) + 20 * share) / (F.count("label") + 20)).alias(f"{name}_quality"))
        table = table.join(rate, name)
    table = VectorAssembler(inputCols=TEXT_VIEW, outputCol="text_view").transform(table)
    table = stored(VectorAssembler(inputCols=PAGE_VIEW, outputCol="page_view").transform(table).select("id", "label", "text_view", "page_view"), "quality-views")

    from_page = from_text = F.lit(None).cast("double")  # what each view learns from the other
    scored = table
    for _ in range(rounds + 1):
        text_model, page_model = (_fit(scored.withColumn("target", F.coalesce("label", hint)), view) for view, hint in (("text_view", from_page), ("page_view", from_text)))
        scored = table.withColumns({"text_score": _probability(text_model, "text_view"), "page_score": _probability(page_model, "page_view")})
        from_text, from_page = _sure("text_score", confident), _sure("page_score", confident)
    logit = lambda x: F.log((F.col(x) + 1e-6) / (1 - F.col(x) + 1e-6))
    both = VectorAssembler(inputCols=["text_logit", "page_logit"], outputCol="both").transform(scored.withColumns({"text_logit": logit("text_score"), "page_logit": logit("page_score")}))
    model = _fit(both.withColumn("target", F.col("label")), "both")
    return both.select(F.col("id").alias(id_col), "text_score", "page_score", _probability(model, "both").alias("score"))


def _fit(rows: DataFrame, view: str) -> tuple[list[float], float]:
    model = LogisticRegression(featuresCol=view, labelCol="target", regParam=1e-3, maxIter=50).fit(rows.where("target is not null"))
    return [float(x) for x in model.coefficients], float(model.intercept)


def _probability(model: tuple[list[float], float], view: str) -> Column:
    values = vector_to_array(view)
    return 1 / (1 + F.exp(-sum((values[i] * w for i, w in enumerate(model[0])), F.lit(model[1]))))


def _sure(score: str, confident: float) -> Column:
    return F.when(F.col(score) >= confident, 1.0).when(F.col(score) <= 1 - confident, 0.0)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters = np.array([chr(b).isalnum() and b < 128 or b >= 128 for b in range(256)])
    for batch in small_batches(batches):
        out = np.zeros((len(_STATS), len(batch)))
        for words in word_blocks(batch.column(1), VISIBLE, fold=True):
            for row in range(words.rows):
                a, b = words.bounds[row], words.bounds[row + 1]
                if a == b:
                    continue
                text, own = words.data[words.starts[a] : words.ends[b - 1]], words.hashes[a:b]
                counts, lengths, n = group_counts(own), words.ends[a:b] - words.starts[a:b], b - a
                first = words.data[words.starts[a:b]]
                lines = int((text == 0x0A).sum()) + 1
                symbols = (~letters[text] & VISIBLE[text]).sum()
                out[:, words.first_row + row] = (
                    np.log1p(n), len(counts) / n, counts.max() / n, (own[1:] == own[:-1]).mean() if n > 1 else 0, lengths.mean(), (lengths > 14).mean(), ((first >= 0x41) & (first <= 0x5A)).mean(),
                    np.log1p(len(text)), np.log1p(lines), np.log1p(len(text) / lines), symbols / len(text), ((text >= 0x30) & (text <= 0x39)).mean(), (text == 0x7C).sum() / n)
        keep = [batch.column(i) for i in (0, 2, 3)]
        yield pa.RecordBatch.from_arrays([*keep, *map(pa.array, out)], names=["id", "source", "lang", *_STATS])
