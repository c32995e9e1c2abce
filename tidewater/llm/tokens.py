"""Token ids and token counts by a word-level vocabulary, looked up once per distinct word.

The tokenizer file must describe a tokenizer that drops white space, so that
the pieces of a text are the pieces of its white-space separated words in
order; ``read_tokenizer`` checks this. The library's model then splits a
pre-token into pieces the first time a task meets it.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from operator import mul

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.text import MEMO_ENTRIES, utf8


def read_tokenizer(path: str) -> str:
    """Definition of a ``tokenizers`` JSON file, to be sent to the tasks; its size is that of the vocabulary."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    encode = _load(definition).encode
    parts = ["One", "two,", "3x", "é."]
    whole = encode(" \n".join(parts) + "\t", add_special_tokens=False).ids
    if whole != [i for part in parts for i in encode(part, add_special_tokens=False).ids]:
        raise ValueError(f"{path}: this tokenizer does not treat words separated by white space apart")
    return definition


def _load(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


#: White space and printable characters up to U+00FF; all libraries agree on their case and class, and they are in composed form.
_COMMON = re.compile("[\t-\r -~¡-¬®-ÿ]*")
#: Marks a word that the library encodes whole.
_WHOLE = "\0"


def _common_split(definition: str):
    """The tokenizer's own way to cut text of common characters into pre-tokens, or None if it has another form."""
    import regex

    parts = json.loads(definition)
    steps = {x["type"]: x for x in (parts["normalizer"] or {}).get("normalizers", [])}
    cuts = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
    if not {"Lowercase"} <= steps.keys() <= {"NFC", "Replace", "Lowercase"} or [x["type"] for x in cuts] != ["Split", "ByteLevel"]:
        return None
    if cuts[0]["behavior"] != "Removed" or not cuts[0]["invert"] or "Regex" not in cuts[0]["pattern"] or cuts[1]["use_regex"]:
        return None
    find = regex.compile(cuts[0]["pattern"]["Regex"]).findall
    return lambda text: find(text.lower())


class PreTokens(dict):
    """``keep(ids)`` of each distinct pre-token, worked out once by the library.

    Words with rarer characters, and those that hold a special token's string,
    are pre-tokens of their own, which the library encodes as they are.
    """

    def __init__(self, definition: str, keep) -> None:
        from tokenizers.pre_tokenizers import ByteLevel

        self._keep, self._tokenizer, self._split = keep, _load(definition), _common_split(definition)
        self._tokenize, self._as_bytes = self._tokenizer.model.tokenize, ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._special = [x["content"] for x in json.loads(definition)["added_tokens"]]

    def __missing__(self, part: str):
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if part[0] == _WHOLE:
            ids = self._tokenizer.encode(part[1:], add_special_tokens=False).ids
        else:
            ids = [x.id for x in self._tokenize(part if part.isascii() else self._as_bytes(part)[0][0])]
        value = self[part] = self._keep(ids)
        return value

    def _plain(self, text: str) -> bool:
        return bool(self._split and _COMMON.fullmatch(text)) and not any(x in text for x in self._special)

    def of(self, text: bytes) -> list[str]:
        """The pre-tokens of a whole text, in order."""
        if self._plain(whole := text.decode()):
            return self._split(whole)
        words = (w.decode() for w in text.split())
        return [p for w in words for p in (self._split(w) if self._plain(w) else (_WHOLE + w,))]


@lru_cache(maxsize=2)
def shared_pretokens(definition: str, keep) -> PreTokens:
    """One memo for all tasks that a Python worker runs in turn."""
    return PreTokens(definition, keep)


def count_tokens(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text, as (id, n_bytes, n_tokens).

    Each task reduces a document to its distinct pre-tokens and their
    frequencies, has the library count the pieces of each distinct pre-token
    once, joins the two and sums. No id sequence of a text is built, and
    nothing is shuffled. A null or empty text has 0 bytes and 0 tokens. Rows
    stay as they are, repeated ids included; other columns are not read.
    """
    definition = read_tokenizer(tokenizer_path)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = shared_pretokens(definition, len)
        for batch in batches:
            texts = [utf8(x) for x in batch["text"]]
            frequencies = (Counter(pieces.of(x)) for x in texts)
            totals = [sum(map(mul, map(pieces.__getitem__, f), f.values())) for f in frequencies]
            yield pd.DataFrame({"id": batch["id"], "n_bytes": [len(x) for x in texts], "n_tokens": totals})

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return rows.mapInPandas(count, schema).withColumnRenamed("id", id_col)
