"""Secret scan with linking of credentials that come in several parts.

Some strings are secrets by their own form: assigned passwords and tokens,
access key ids, long hexadecimal keys. Others are weak candidates: an account
name, a service address, a long mixed token. Those are reported only where the
parts complete each other: an account beside a secret, a bare token beside an
identifier, an address beside both. Parts belong together within a scope, a
stretch of the document; they meet in an interval join over stretches of that
length, in which each stretch holds one row per role however many parts it has.

Regular expressions, offsets and joins are all Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.tables import read_table, stored, text_key


@dataclass(frozen=True)
class Kind:
    """One kind of string: its pattern, the least length of ``group``, its role, and the roles it needs nearby."""

    name: str
    pattern: str
    least: int
    role: str
    group: int = 0
    needs: tuple[str, ...] = ()
    also: str = ""


# In the order in which spans with the same start are listed.
KINDS = (
    Kind("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         6, "secret", group=2),
    Kind("access", r"AKIA[A-Z0-9]+", 20, "identifier"),
    Kind("hex", r"[0-9a-f]{24,}", 24, "secret"),
    Kind("account", r"""\b((?i)user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.+-]+)""",
         3, "identifier", group=2, needs=("secret",)),
    Kind("endpoint", r"\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+",
         10, "endpoint", needs=("identifier", "secret")),
    Kind("bare", r"[A-Za-z0-9+/]{32,}", 32, "secret", needs=("identifier",),
         also=r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])"),
)
BASE_KINDS = ("assign", "access", "hex")
SCOPE = 300


def _matches(text: Column, kind: Kind, order: int) -> Column:
    """All matches of one kind with the length of the text before each, since the match before it."""
    pattern = F.lit(kind.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    paired = F.zip_with(F.split(text, kind.pattern, -1), found, lambda gap, match: F.struct(
        F.lit(order).alias("kind"), F.length(gap).alias("gap"), match.alias("match")))
    return F.when(F.size(found) > 0, F.slice(paired, F.lit(1), F.size(found)))


def _is_any(kind: Column, test) -> Column:
    """``test(k)`` for the kind that the column names by its place."""
    out = F.lit(None)
    for order, k in enumerate(KINDS):
        out = F.when(kind == order, test(k)).otherwise(out)
    return out


def candidate_spans(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """Spans of all kinds, weak ones included, as code points with the end exclusive."""
    column = F.col(f"`{text}`")
    kinds = F.array_compact(F.array(*(_matches(column, k, order) for order, k in enumerate(KINDS))))
    each = (docs.select(F.col(f"`{id_col}`").alias("id"), text_key(column).alias("text_key"), kinds.alias("kinds"))
            .where(F.size("kinds") > 0)
            .select("id", "text_key", F.explode("kinds").alias("found"))
            .select("id", "text_key", F.posexplode("found").alias("place", "m")).select("id", "text_key", "place", "m.*"))
    strong = _is_any(F.col("kind"), lambda k: (
        (F.length(F.regexp_extract("match", k.pattern, k.group)) >= k.least)
        & (F.col("match").rlike(k.also) if k.also else F.lit(True))))
    # Repeated rows bring the same match more than once; one is enough.
    rows = (each.select("id", "text_key", "kind", "place", "gap", F.length("match").alias("length"), strong.alias("ok"))
            .groupBy("id", "text_key", "kind", "place").agg(*(F.first(c).alias(c) for c in ("gap", "length", "ok"))))
    return rows.selectExpr("id", "text_key", "kind", "ok", "length", """
        sum(gap + length) OVER (PARTITION BY id, text_key, kind ORDER BY place
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS `end`""").where("ok").select(
        "id", "text_key", "kind", (F.col("end") - F.col("length")).alias("start"), "end")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """``(id, text_key, kind, start, end)`` of every secret; ``kind`` is the place in ``KINDS``.

    Null and empty texts have none. Rows that repeat an id and its text share
    one set of spans; rows that share an id but not the text have their own.
    """
    spans = stored(candidate_spans(docs, id_col, text), "spans")
    role = _is_any(F.col("kind"), lambda k: F.lit(k.role))
    stretches = (spans.withColumn("role", role)
                 .groupBy("id", "text_key", "role", F.floor(F.col("start") / scope).alias("stretch"))
                 .agg(F.min("start").alias("first"), F.max("start").alias("last")))
    weak = spans.where(F.col("kind") >= len(BASE_KINDS)).withColumn("at", F.floor(F.col("start") / scope)).withColumn(
        "near", F.explode(F.array(F.col("at") - 1, F.col("at"), F.col("at") + 1)))
    w, s = weak.alias("w"), stretches.alias("s")
    within = (F.col("w.id").eqNullSafe(F.col("s.id")) & (F.col("w.text_key") == F.col("s.text_key"))
              & (F.col("w.near") == F.col("s.stretch"))
              & (F.col("s.last") >= F.col("w.start") - scope) & (F.col("s.first") <= F.col("w.start") + scope))
    linked = (w.join(s, within).groupBy("w.id", "w.text_key", "w.kind", "w.start", "w.end")
              .agg(F.collect_set("s.role").alias("roles"))
              .where(_is_any(F.col("kind"), lambda k: F.size(F.array_intersect(
                  "roles", F.array(*map(F.lit, k.needs or ("",))))) == len(k.needs)))
              .drop("roles"))
    return spans.where(F.col("kind") < len(BASE_KINDS)).union(linked)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the plain kinds, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    name = F.element_at(F.array(*(F.lit(k.name) for k in KINDS)), F.col("kind") + 1)
    label = F.concat_ws(":", name, "start", "end")
    of = {k: F.count_if(F.col("kind") == order) for order, k in enumerate(BASE_KINDS)}

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda s: s["label"]), ",")

    span = F.struct("start", "kind", label.alias("label"))
    found = (find_secrets(docs).groupBy("id", "text_key")
             .agg(*(n.alias(f"n_{k}") for k, n in of.items()),
                  listed(F.collect_list(F.when(F.col("kind") < len(BASE_KINDS), span))).alias("base"),
                  listed(F.collect_list(span)).alias("spans")))
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("key"))
    return (keyed.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("text_key")), "left")
            .select("doc_id", *(F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
                    F.sha2(F.coalesce("base", F.lit("")).cast("binary"), 256).alias("base_sha256"),
                    F.coalesce("spans", F.lit("")).alias("spans")))
