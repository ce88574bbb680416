"""Language of web pages from several kinds of evidence, weighed by Bayes' rule.

The text is scored under letter-triple models of every language, counted over
all labelled documents. Three more witnesses say something of a page without
reading it: the language its markup declares, the suffix of its address, and
the other pages of its host. How far each can be trusted is not assumed but
counted over all pages, with the text's own verdict as the measure: grouped
sums of text posteriors give the chance of each declaration and suffix under
each language, and the share of each language on a host. Hosts with few pages
lean on their domain, and small domains on all pages.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.tables import read_table, stored, texts

BUCKETS = 1 << 16
HIDDEN = re.compile(r"(?is)<(script|style|title|template)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[a-z/!?][^>]*(?:>|\Z)")
DECLARED = r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})"
HOST = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)"


@dataclass(frozen=True)
class EvidenceRules:
    """``overlap`` is how many letter triples count as one witness; ``lean`` is how many pages a broader group is worth.

    Neighbouring triples share letters, so they are no independent witnesses.
    The weight of a text grows with its length without bound.
    """

    overlap: float = 3.0
    lean: float = 5.0


def triple_codes(text: str) -> np.ndarray:
    """A bucket for each run of three characters of a text in lower case, all white space alike."""
    padded = " " + " ".join(text.lower().split()) + " "
    points = np.frombuffer(padded.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    mixed = (points[:-2] * np.uint64(0x1F123BB5) + points[1:-1] * np.uint64(0x5851F42D) + points[2:]) \
        * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(48)).astype(np.int64)


def _count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Triple counts of a partition by language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
            if text.strip():
                held = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                held += np.bincount(triple_codes(text), minlength=BUCKETS)
    for lang, held in counts.items():
        used = np.flatnonzero(held)
        yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(held[used])],
                              names=["lang", "bucket", "n"])


def language_models(docs: DataFrame, lang: str = "lang", text: str = "text") -> tuple[list[str], np.ndarray]:
    """The languages of the labelled documents and the log chance of every triple under each.

    The counts that reach the driver are bounded by languages times buckets.
    """
    counts = (docs.where(F.col(lang).isNotNull()).select(lang, text)
              .mapInArrow(_count_triples, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.full((len(langs), BUCKETS), 0.5)
    np.add.at(table, (np.searchsorted(langs, counts["lang"]), counts["bucket"].to_numpy(np.int64)), counts["n"])
    return langs, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def visible_text(page: str) -> str:
    """The text of a page without markup, its character references decoded."""
    return markup.unescape(HIDDEN.sub(" ", page))


def _text_posterior(models: np.ndarray, overlap: float):
    @F.arrow_udf("array<double>")
    def posterior(column: pa.Array) -> pa.Array:
        out = []
        for page in texts(column):
            text = visible_text(page)
            codes = triple_codes(text) if text.strip() else np.zeros(0, np.int64)
            score = models[:, codes].sum(axis=1, dtype=np.float64) / overlap
            p = np.exp(score - score.max())
            out.append((p / p.sum()).tolist())
        return pa.array(out, pa.list_(pa.float64()))

    return posterior.asNondeterministic()


def _sums(pages: DataFrame, key: str, name: str, n_langs: int) -> DataFrame:
    """Summed text posteriors of all pages by ``key``, one array per group."""
    total = F.array(*(F.sum(F.col("by_text")[k]) for k in range(n_langs)))
    return pages.groupBy(F.col(key).alias(f"{name}_key")).agg(total.alias(name))


def _add(a: Column, b: Column, sign: int = 1) -> Column:
    return F.zip_with(a, b, lambda x, y: x + sign * y)


def _share(own: Column, broad: Column, lean: float) -> Column:
    """Shares of the languages in a group, leaning on a broader group's shares."""
    size = F.aggregate(own, F.lit(0.0), lambda s, x: s + x)
    return F.zip_with(own, broad, lambda x, y: (F.greatest(x, F.lit(0.0)) + lean * y) / (F.greatest(size, F.lit(0.0)) + lean))


def page_languages_by_evidence(pages: DataFrame, langs: list[str], models: np.ndarray, url: str = "url",
                               html: str = "html", rules: EvidenceRules = EvidenceRules()) -> DataFrame:
    """``pages`` without the markup column, with ``lang``, ``probability`` and what text and markup said alone.

    A page without text is judged by the other evidence. Pages without an
    address share one group; so do those that declare nothing. Repeated rows
    each count and each come back. Of equally likely languages the first by
    name is told. Without any language model nothing is told and ``lang`` is
    null. A column that has the name of a result is replaced by it.
    """
    results = ("lang", "probability", "text_lang", "declared")
    others_of_page = [F.col(f"`{c}`") for c in pages.columns if c != html and c.lower() not in results]
    if not langs:
        return pages.select(*others_of_page, *(F.lit(None).cast("double" if name == "probability" else "string").alias(name)
                                               for name in results))
    n, lean = len(langs), rules.lean
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), HOST, 1))
    seen = stored(pages.select(
        F.struct(F.lit(0).alias("_"), *others_of_page).alias("page"), host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"), F.substring_index(host, ".", -1).alias("suffix"),
        F.lower(F.regexp_extract(F.coalesce(html, F.lit("")), DECLARED, 1)).alias("declared"),
        _text_posterior(models, rules.overlap)(F.col(html)).alias("by_text")), "page-evidence")

    totals = seen.agg(*(F.sum(F.col("by_text")[k]) for k in range(n))).first()
    known = [t or 0.0 for t in totals]
    overall = F.array(*(F.lit((t + 1.0) / (sum(known) + n)) for t in known))
    joined = seen
    for key in ("declared", "suffix", "domain", "host"):
        groups = _sums(seen, key, f"of_{key}", n)
        joined = joined.join(groups, F.col(key) == F.col(f"of_{key}_key")).drop(f"of_{key}_key")

    def others(group: str) -> Column:
        """Sums of a group without the page itself, so that no page is a witness to its own language."""
        return _add(F.col(group), F.col("by_text"), -1)

    prior = _share(others("of_host"), _share(others("of_domain"), overall, lean), lean)
    # The chance of a declaration under a language is its share of that language over the language's overall share.
    lift = [F.zip_with(_share(others(f"of_{key}"), overall, lean), overall, lambda x, y: x / y)
            for key in ("declared", "suffix")]
    fused = F.col("by_text")
    for evidence in (prior, *lift):
        fused = F.zip_with(fused, evidence, lambda x, y: F.greatest(x, F.lit(1e-30)) * y)
    names = F.array(*map(F.lit, langs))

    def best(scores: str) -> Column:
        return F.element_at(names, F.array_position(scores, F.array_max(scores)).cast("int"))

    return (joined.withColumn("fused", fused)
            .withColumn("probability", F.array_max("fused") / F.aggregate("fused", F.lit(0.0), lambda s, x: s + x))
            .withColumn("lang", best("fused")).withColumn("text_lang", best("by_text"))
            .withColumn("declared", F.nullif("declared", F.lit("")))
            .select(*(F.col("page").getField(c).alias(c) for c in pages.columns if c != html and c.lower() not in results),
                    *results))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page, with the models counted over all labelled documents."""
    langs, models = language_models(read_table(spark, folder, "documents"))
    return page_languages_by_evidence(read_table(spark, folder, "pages").select("page_id", "url", "html"), langs, models)
