"""Surrogates for personal data: keyed replacements that keep type, format, script and gender."""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Callable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.llm.batches import slices
from starweave.sources.warehouse import scratch_folder

#: Titles that announce a person's name, by the gender they state.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "Госпожа"],
    "m": ["Mr", "Herr", "Señor", "Sr", "Monsieur", "Господин"],
}
#: Given names by script and gender, and syllables of family names by script.
GIVEN = {
    ("LATIN", "f"): ["Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sofia"],
    ("LATIN", "m"): ["Adam", "Daniel", "Felix", "Jonas", "Leo", "Martin", "Paul", "Simon"],
    ("CYRILLIC", "f"): ["Анна", "Вера", "Елена", "Мария", "Ольга", "София"],
    ("CYRILLIC", "m"): ["Антон", "Борис", "Иван", "Максим", "Олег", "Павел"],
}
SYLLABLES = {
    "LATIN": ["bar", "den", "fel", "gor", "hal", "kin", "lom", "mar", "nol", "ran", "sol", "ter", "ven", "wil"],
    "CYRILLIC": ["бор", "вел", "гор", "дан", "кин", "лом", "мар", "нов", "рад", "сол", "тер", "яр"],
}

_TITLE_GENDER = {t: g for g, titles in TITLES.items() for t in titles}
_NAME = r"[^\W\d_]+(?:[-'’][^\W\d_]+)*"
#: Texts without any of these characters hold none of the entities below but names.
_TRIGGER = re.compile(r"[0-9@=]")
_TITLED = re.compile(rf"\b({'|'.join(_TITLE_GENDER)})\b\.? (?=[^\W\d_a-z])({_NAME})(?: (?=[^\W\d_a-z])({_NAME}))?")
_ENTITY = re.compile(
    r"""(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)
      | (?:(?i:passw(?:or)?d|pwd|secret|token|api[_-]?key|access[_-]?key)["']?\s*[=:]\s*["']?)(?P<secret>[^\s"']{6,})
      | (?P<key>\bAKIA[0-9A-Z]{16}\b)
      | (?P<ip>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d))
      | (?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w]|-\d))
      | (?P<phone>(?<![\w])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ ]?|\d{2,4}[ .-])\d{3}[ .-]?\d{4}(?!\w))
      | (?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))""",
    re.VERBOSE,
)
_DIGIT_KINDS = ("card", "phone", "ssn")


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """The entities of a text as (start, end, kind, canonical value), in order, without overlap.

    Mentions that differ only in letter case or in the signs between digits share one value.  Names
    are found after a title, which gives their gender; a family name is one value whatever its title.
    """
    found = []
    if _TRIGGER.search(text):
        for m in _ENTITY.finditer(text):
            kind = m.lastgroup
            value = m[kind]
            if kind in _DIGIT_KINDS:
                value = re.sub(r"\D", "", value)
            found.append((*m.span(kind), kind, value.lower() if kind == "email" else value))
    if any(t in text for t in _TITLE_GENDER):
        for m in _TITLED.finditer(text):
            names = [i for i in (2, 3) if m[i]]
            if len(names) == 2:
                found.append((*m.span(2), f"given_{_TITLE_GENDER[m[1]]}", m[2]))
            found.append((*m.span(names[-1]), "family", m[names[-1]]))
    apart, last = [], 0
    for entity in sorted(found):
        if entity[0] >= last:
            apart.append(entity)
            last = entity[1]
    return apart


def _like(text: str, draw: Random) -> str:
    """Characters of the same kinds as those of ``text``: digits, cases and blocks of the script."""
    digits = "0123456789abcdef" if re.fullmatch(r"(?=.*\d)(?=.*[a-f])[0-9a-f]{8,}", text) else "0123456789"

    def one(c: str) -> str:
        if c in digits:
            return draw.choice(digits)
        if not c.isalpha():
            return c
        if c.isascii():
            return draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ" if c.isupper() else "abcdefghijklmnopqrstuvwxyz")
        block = [x for x in map(chr, range(ord(c) & ~31, (ord(c) & ~31) + 32)) if x.isalpha() and x.isupper() == c.isupper()]
        return draw.choice(block)

    return "".join(map(one, text))


def _luhn(digits: str) -> int:
    """The Luhn sum of a digit string, modulo 10; 0 for a valid card number."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def surrogate(kind: str, value: str, key: bytes, attempt: int) -> str:
    """The replacement of a canonical value: fixed by key, kind, value and attempt."""
    draw = Random(hmac.new(key, f"{kind}\0{value}\0{attempt}".encode(), hashlib.sha256).digest())
    if kind == "email":
        local, _, domain = value.partition("@")
        return f"{_like(local, draw)}@{_like(domain.split('.')[0], draw)}.example.com"
    if kind == "ip":
        return ".".join(str(draw.randint(1, 254)) for _ in range(4))
    if kind == "card":
        made = _like(value, draw)
        return made[:-1] + str((int(made[-1]) - (_luhn(made) - _luhn(value))) % 10)
    if kind == "phone":
        return value[:-10] + str(draw.randint(2, 9)) + _like(value[-9:], draw) if len(value) >= 10 else _like(value, draw)
    if kind == "key":
        return "AKIA" + _like(value[4:], draw)
    script = unicodedata.name(value[0], "?").split()[0]
    if kind.startswith("given") and (script, kind[-1]) in GIVEN:  # later attempts give double names
        return "-".join(draw.choice(GIVEN[script, kind[-1]]) for _ in range(attempt + 1))
    if kind == "family" and script in SYLLABLES:
        return "".join(draw.choice(SYLLABLES[script]) for _ in range(3 + attempt)).capitalize()
    return _like(value, draw)


def _write_as(mention: str, kind: str, made: str) -> str:
    """Put a surrogate into the format of one mention."""
    if kind in _DIGIT_KINDS:
        digits = iter(made)
        return re.sub(r"\d", lambda _: next(digits), mention)
    return made.upper() if mention.isupper() else made


_FOUND = "doc string, kind string, value string"
_ENTITIES = f"{_FOUND.partition(', ')[2]}, attempt int, made string"


def resolve_clashes(found: DataFrame, key: bytes, make: Callable[[str, str, bytes, int], str] = surrogate) -> DataFrame:
    """Give each distinct (kind, value) a surrogate that no other has and that is no real value.

    Returns kind, value, attempt and made.  Of the values that share a surrogate the smallest keeps
    it and the others try again, until no clash is left.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            made = [make(k, v, key, a) for k, v, a in zip(*(b.column(c).to_pylist() for c in ("kind", "value", "attempt")))]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(made, pa.string())], names=["kind", "value", "attempt", "made"])

    spark = found.sparkSession
    folder = scratch_folder(spark, "surrogates")
    table = found.select("kind", "value").distinct().withColumn("attempt", F.lit(0))
    for step in range(1000):
        table.mapInArrow(fill, _ENTITIES).write.parquet(f"{folder}/{step}")
        current = spark.read.schema(_ENTITIES).parquet(f"{folder}/{step}")
        shared = current.groupBy("kind", "made").agg(F.min("value").alias("keeper"), F.count("*").alias("n")).where("n > 1")
        real = current.select("kind", F.col("value").alias("made")).withColumn("is_real", F.lit(True))
        losers = (
            current.join(shared, ["kind", "made"], "left")
            .join(real, ["kind", "made"], "left")
            .withColumn("again", F.coalesce("is_real", F.lit(False)) | F.coalesce(F.col("value") != F.col("keeper"), F.lit(False)))
        )
        if losers.where("again").isEmpty():
            return current
        table = losers.select("kind", "value", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))
    raise RuntimeError("surrogates still clash after 1000 attempts: some kind has more values than formats")


def replace_entities(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """Replace every entity in ``text_col`` by its surrogate and add the number of replacements.

    The same value gets the same surrogate in all documents, and different values get different
    ones.  All other columns stay; one named ``count_col`` is replaced.  Null texts stay null, and
    repeated rows are treated alike.  The entities found are kept in the scratch folder of the run,
    which therefore needs the same protection as the documents.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "entities")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for part, texts in slices(batch, "text"):
                for doc, text in zip(part.column("doc").to_pylist(), texts):
                    rows.update((doc, kind, value) for _, _, kind, value in find_entities((text or b"").decode("utf-8", "replace")))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names=["doc", "kind", "value"])

    docs.select(F.col(id_col).cast("string").alias("doc"), F.col(text_col).alias("text")).mapInArrow(find, _FOUND).write.parquet(folder)
    found = spark.read.schema(_FOUND).parquet(folder)
    later = resolve_clashes(found, key).where("attempt > 0").select("kind", "value", "attempt")

    columns = [c for c in docs.columns if c != count_col]
    source = docs.select(*[F.col(f"`{c}`") for c in columns])
    retried = "_retried_entities"
    if not later.isEmpty():
        of_doc = found.join(later, ["kind", "value"]).groupBy("doc").agg(F.collect_set(F.struct("kind", "value", "attempt")).alias(retried))
        source = source.join(of_doc, source[id_col].cast("string").eqNullSafe(of_doc["doc"]), "left").drop("doc")
    schema = T.StructType([*(docs.schema[c] for c in columns), T.StructField(count_col, T.LongType())])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, text_col):
                retries = part.column(retried).to_pylist() if retried in part.schema.names else [None] * len(texts)
                new, counts = [], []
                for text, again in zip(texts, retries):
                    text = None if text is None else text.decode("utf-8", "replace")
                    attempts = {(e["kind"], e["value"]): e["attempt"] for e in again or ()}
                    pieces, last = [], 0
                    spans = find_entities(text or "")
                    for start, end, kind, value in spans:
                        made = surrogate(kind, value, key, attempts.get((kind, value), 0))
                        pieces += [text[last:start], _write_as(text[start:end], kind, made)]
                        last = end
                    new.append("".join([*pieces, text[last:]]) if spans else text)
                    counts.append(len(spans))
                made_columns = {text_col: pa.array(new, pa.string()), count_col: pa.array(counts, pa.int64())}
                yield pa.RecordBatch.from_arrays([made_columns[c] if c in made_columns else part.column(c) for c in schema.names], names=schema.names)

    return source.mapInArrow(rewrite, schema)
