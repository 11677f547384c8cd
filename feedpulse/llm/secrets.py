"""Secret scans with corpus-wide ownership frequency.

Every text is searched for credential-like spans. The hashes of their values are
then counted over the whole corpus: a value that many owners publish is a copied
example, one that a single owner holds and that looks random is treated as live.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType

from feedpulse.llm.tables import corpus_table, with_small_batches
from feedpulse.llm.scratch import Scratch

#: Values published by so many owners are taken for copied examples.
EXAMPLE_OWNERS = 5
MASK = "[secret removed]"

#: Kinds of spans in order; the first three are the base kinds. Group "value" or the whole match is the secret.
KINDS = {
    "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
                         re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
    "github": re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}"),
    "slack": re.compile(r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    "jwt": re.compile(r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    # Up to the END line, or as far as a cut-off key goes on. Line ends may be written as \\n.
    "private_key": re.compile(
        r"-----BEGIN (?P<label>(?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?)-----"
        r"(?:(?P<value>(?:(?!-----BEGIN ).)*?)-----END (?P=label)-----"
        r"|(?P<cut>(?:(?:\s|\\[nr])*[A-Za-z0-9+/=]{16,})*(?:(?:\s|\\[nr])+[A-Za-z0-9+/=]+\s*\Z)?))", re.DOTALL),
}
BASE_KINDS = ("assign", "access", "hex")
#: A text without the literal has no span of the kind.
_LITERALS = {"access": ("AKIA",), "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), "slack": ("xox",), "jwt": ("eyJ",),
             "private_key": ("PRIVATE KEY",)}
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_HEX_DIGITS = bytes(104 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
_ASSIGN_VALUE_LENGTH = 6
_LINE_END = re.compile(r"\s|\\[nr]")
_UNSPEAKABLE = re.compile(r"[bcdfghjklmnpqrstvwxz]{6}", re.IGNORECASE)

_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                             ("value_hash", pa.string()), ("random", pa.bool_())]))


def looks_random(value: str, kind: str = "assign") -> bool:
    """Whether a value of a kind can be a generated or chosen secret instead of a placeholder or an ordinary word.

    Long hexadecimal runs need digits and letters. Keys of a fixed format only need
    to vary. An assigned value may be short; it needs a digit, or letters that do
    not read as words, as "password: required" is no secret.
    """
    varied = len(set(value))
    if kind == "hex":
        return varied >= 8 and any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
    if kind != "assign":
        return varied >= 8
    return varied >= 4 and (any(c.isdigit() for c in value) or not _reads_as_words(value))


def _reads_as_words(value: str) -> bool:
    """Whether the capitals only start words and no run of consonants is too long to speak."""
    capitals = sum(a.islower() and b.isupper() for a, b in zip(value, value[1:]))
    return capitals * 4 <= len(value) and not _UNSPEAKABLE.search(value)


def _secret_value(kind: str, match: re.Match) -> str:
    """The secret of a span; that of a private key is its body, however its lines are broken."""
    if kind == "private_key":
        return _LINE_END.sub("", match["value"] or match["cut"] or "")
    return match["value"] if kind == "assign" else match[0]


def _may_hold(kind: str, text: str, lowered: str, hex_runs: bytes) -> bool:
    """A quick test that fails only for texts without a span of the kind."""
    if kind == "assign":
        return any(x in lowered for x in _NAMES)
    if kind == "hex":
        return b"h" * 24 in hex_runs
    return any(x in text for x in _LITERALS[kind])


def find_secrets(text: str) -> list[dict]:
    """All spans of a text by start, then kind; positions are code points and ends are exclusive."""
    found = []
    lowered, hex_runs = text.lower(), text.encode("utf-8", "replace").translate(_HEX_DIGITS)
    for order, (kind, pattern) in enumerate(KINDS.items()):
        if not _may_hold(kind, text, lowered, hex_runs):
            continue
        for match in pattern.finditer(text):
            value = _secret_value(kind, match)
            if kind == "assign" and len(value) < _ASSIGN_VALUE_LENGTH:
                continue
            found.append((match.start(), order, {
                "kind": kind, "start": match.start(), "end": match.end(),
                "value_hash": hashlib.sha256(value.encode("utf-8", "replace")).hexdigest()[:32],
                "random": looks_random(value, kind)}))
    return [x for _, _, x in sorted(found, key=lambda f: f[:2])]


@F.arrow_udf(from_arrow_type(_FOUND))
def _scan(column: pa.Array) -> pa.Array:
    return pa.array([find_secrets(x.as_py() or "") for x in column], _FOUND)


# Spark repeats a deterministic function to filter by its result, with a second Python worker for each task.
_scan = _scan.asNondeterministic()


@F.arrow_udf(StringType())
def _masked(column: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(column.to_pylist(), spans.to_pylist()):
        text, parts, at = text or "", [], 0
        for span in found or ():
            if span["live"] and span["end"] > at:
                parts += [text[at:max(at, span["start"])], MASK if span["start"] >= at else ""]
                at = span["end"]
        out.append("".join([*parts, text[at:]]))
    return pa.array(out, pa.string())


def value_owners(found: DataFrame, owner: str, repository: str) -> DataFrame:
    """Distinct owners and repositories per value hash; null owners and repositories are not counted."""
    values = found.select(F.explode("secrets.value_hash").alias("value_hash"), F.col("row")[owner].alias("owner"),
                          F.col("row")[repository].alias("repository"))
    return values.groupBy("value_hash").agg(F.count_distinct("owner").alias("owners"),
                                            F.count_distinct("repository").alias("repositories"))


def scan_secrets(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Add ``secrets``: every span of a text with its value's owners and repositories, and whether it is live.

    A value is live when it looks random and fewer than ``example_owners`` owners
    publish it. Null, empty and clean texts have an empty list. Rows are neither
    dropped nor merged; an existing column ``secrets`` is replaced, others may have any name.
    """
    hits, clean = _judged(docs, text, owner, repository, example_owners)
    return hits.unionByName(clean).select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "secrets"], "secrets")


def _judged(docs: DataFrame, text: str, owner: str, repository: str, example_owners: int) -> tuple[DataFrame, DataFrame]:
    """Each row of ``docs`` as one value with the secrets of its text: the rows that have some, and the others."""
    scanned = with_small_batches(docs).select(F.struct("*").alias("row"), _scan(F.col(text)).alias("secrets"))
    scratch = Scratch(docs.sparkSession, "secret-scan")
    found = scratch.keep(scanned.where(F.size("secrets") > 0), "found")
    # The verdict on a text depends on its list of values alone, so that repeated rows need no key of their own.
    lists = found.select(F.col("secrets.value_hash").alias("values")).distinct()
    counted = lists.select("values", F.explode(F.array_distinct("values")).alias("value_hash")).join(
        value_owners(found, owner, repository), "value_hash")
    verdicts = counted.groupBy("values").agg(F.map_from_entries(F.collect_list(
        F.struct("value_hash", F.struct("owners", "repositories")))).alias("counts"))
    # Written first, so that Spark can split the join where very many texts hold the same values.
    verdicts = scratch.keep(verdicts, "verdicts")
    joined = found.withColumn("values", F.col("secrets.value_hash")).join(verdicts, "values")

    def judged(span):
        owners = F.col("counts")[span["value_hash"]]["owners"]
        return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        owners.alias("owners"), F.col("counts")[span["value_hash"]]["repositories"].alias("repositories"),
                        (span["random"] & (owners < example_owners)).alias("live"))

    hits = joined.withColumn("secrets", F.transform("secrets", judged)).select(*scanned.columns)
    clean = scanned.where(F.size("secrets") == 0).withColumn(
        "secrets", F.array().cast(hits.schema["secrets"].dataType))
    return hits, clean


def mask_secrets(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Replace live secrets in the texts by a mark; all rows stay, copied examples too."""
    hits, clean = _judged(docs, text, owner, repository, EXAMPLE_OWNERS)
    live, whole = F.exists("secrets", lambda s: s["live"]), F.col("row")[text]
    masked = F.when(live, _masked(whole, F.col("secrets"))).otherwise(whole)
    changed = hits.select(*[(masked if c == text else F.col("row")[c]).alias(c) for c in docs.columns])
    return changed.union(clean.select(*[F.col("row")[c].alias(c) for c in docs.columns]))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, all spans, and how many values are live or copied."""
    docs = corpus_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    found = scan_secrets(docs)

    def count(test) -> Column:
        return F.size(F.filter("secrets", test)).cast("long")

    def of_kind(kind: str) -> Column:
        return count(lambda s: s["kind"] == kind)

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"), count(lambda s: ~s["live"]).alias("n_copied"))
