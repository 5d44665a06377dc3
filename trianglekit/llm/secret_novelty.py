"""Secrets in texts: known formats, and strings that a primed compressor finds new.

Three patterns find assignments to secret names, access keys and long hexadecimal
strings.  Beyond them, a string that starts within ``REACH`` characters after a
sensitive word is a candidate, however long it is.  It is compressed with a zstandard dictionary made of the
text around it and of common identifiers: a name, a path or a word that the text uses
elsewhere costs few bytes, a random key costs nearly as many as it has characters.
Candidates that stay incompressible are reported as ``novel``.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trianglekit.sources.tables import read_table

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

#: Words after which a secret may stand.
SENSITIVE = re.compile(
    r"passw(?:or)?d|passphrase|secret|token|(?:api|access|private)[\x20_-]?key|credential|bearer|authorization"
    r"|signature", re.ASCII | re.IGNORECASE,
)
LEAST = 12
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=~-]{%d,}" % LEAST, re.ASCII)
REACH = 64
AROUND = 2048
#: Compressed bytes per character from which a candidate is new to its surroundings.
NOVELTY = 0.8

IDENTIFIERS = b""" abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 example placeholder changeme
 your_password_here xxxxxxxxxxxxxxxx username user_name password passwd secret_key client_secret client_id access_token
 refresh_token authorization bearer api_key private_key public_key session_id request response config settings
 environment variable default localhost 127.0.0.1 https://www. http:// .com/ .org/ index.html application/json
 text/plain utf-8 function return import export const string integer boolean undefined null true false self
 __init__ getElementById addEventListener prototype constructor toString parseInt console.log document window
 2020-01-01 2021-01-01 2022-01-01 2023-01-01 2024-01-01 2025-01-01 T00:00:00Z """


def novelty(candidate: str, around: str) -> float:
    """Compressed bytes that ``candidate`` adds to ``around`` and the identifiers, per character."""
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS + around.encode("utf-8", "replace"),
                                           dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False, write_dict_id=False)
    return (len(packer.compress(candidate.encode())) - len(packer.compress(b""))) / len(candidate)


def _is_key_like(text: str) -> bool:
    return any(c.isdigit() for c in text) and any(c.isalpha() for c in text)


def _joined(spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """The stretches of text that the spans cover, in order and apart from each other."""
    stretches: list[tuple[int, int]] = []
    for start, end, _ in sorted(spans):
        if stretches and start <= stretches[-1][1]:
            start, end = stretches[-1][0], max(end, stretches.pop()[1])
        stretches.append((start, end))
    return stretches


def find_spans(text: str | None) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of every secret, by start, then kind; positions count code points.

    A null or empty text has none.  Candidates and known secrets are both walked through
    in the order of the text, so that the time grows with its length.
    """
    if not text:
        return []
    found = [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16] if "AKIA" in text else []
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    if marks := list(SENSITIVE.finditer(text)):
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        known, at, tried = _joined(found), 0, 0
        for mark in marks:
            for m in CANDIDATE.finditer(text, max(tried, mark.end()), mark.end() + REACH + LEAST - 1):
                start, end = CANDIDATE.match(text, m.start()).span()
                tried = end
                while at < len(known) and known[at][1] <= start:
                    at += 1
                if at < len(known) and known[at][0] < end or not _is_key_like(text[start:end]):
                    continue
                around = text[max(0, start - AROUND):start] + text[end:end + AROUND]
                if novelty(text[start:end], around) >= NOVELTY:
                    found.append((start, end, 3))
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found, key=lambda f: (f[0], f[2], f[1]))]


def secret_spans(text: Column) -> Column:
    """Column: a list of ``kind, start, end`` for each text; empty for a null or empty one."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array(
            [[{"kind": k, "start": a, "end": b} for a, b, k in find_spans(t.as_py())] for t in texts], pa.list_(span)
        )

    return found(text)


def redact(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """The text with every span, and spans that overlap as one, replaced by ``mark``."""
    merged = F.aggregate(
        spans, F.array().cast("array<struct<start:long,end:long>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s["start"] < F.coalesce(F.get(done, F.size(done) - 1)["end"], F.lit(0))),
            F.concat(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
                F.get(done, F.size(done) - 1)["start"].alias("start"),
                F.greatest(F.get(done, F.size(done) - 1)["end"], s["end"]).alias("end"),
            ))),
        ).otherwise(F.concat(done, F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))),
    )
    cut = F.transform(F.array(merged), lambda m: F.array_join(F.transform(
        F.concat(F.array(F.lit(0).cast("long")), m["end"]),
        lambda start, i: F.substr(text, start + 1, F.coalesce(F.get(m, i)["start"], F.length(text)) - start),
    ), mark))[0]
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: how many of each known format, and where all of them are."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("s"))
    told = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    ), ",")
    count = lambda kind: F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in KINDS],
        F.sha2(told(F.filter("s", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        told(F.col("s")).alias("spans"),
    )
