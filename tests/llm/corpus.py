"""Helpers for building small test corpora. All words, insults and credentials are synthetic."""

import random
import re
import zlib
from itertools import accumulate

import pyarrow.parquet as pq

from tillwise.sources.literals import create_literal_df

SYLLABLES = {
    "north": "sk va rn ul fj ot hv ek".split(),
    "south": "ma lí ño ce ra di lo za".split(),
    "east": "ко ни ра ше ту вы да зе".split(),
}

# Null, empty, whitespace-only, no letters, single character, and non-BMP Unicode.
EDGE_CASE_TEXTS = [None, "", " \t\n", "12 34 -- !", "a", "İ 😀 𝒜́ 抹茶\x00"]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "score predicted record row digest size label count shard spans ids queue _route".split()


class TextGenerator:
    """Generate text in a synthetic language with Zipf-like word frequencies."""

    def __init__(self, language="north", seed=1, vocab_size=3000):
        vocab_rng = random.Random(language)
        self.vocabulary = [
            "".join(vocab_rng.choices(SYLLABLES[language], k=vocab_rng.randint(2, 5)))
            for _ in range(vocab_size)
        ]
        self.random = random.Random(f"{language} {seed}")
        self._weights = list(accumulate(1 / rank for rank in range(5, vocab_size + 5)))

    def words(self, num_words):
        return self.random.choices(
            self.vocabulary, cum_weights=self._weights, k=num_words
        )

    def text(self, num_words):
        return " ".join(self.words(num_words))

    def edited(self, text, num_edits):
        """Return ``text`` with ``num_edits`` words replaced at random."""
        words = text.split()
        for position in self.random.sample(range(len(words)), num_edits):
            words[position] = self.random.choice(self.vocabulary)
        return " ".join(words)


def documents(spark, texts):
    """Create a DataFrame from texts or ``(doc_id, text)`` tuples. Ids default to the list index."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return create_literal_df(spark, rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'other' AS {name}"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def collect_by_doc_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def shingles(words, width):
    """Return the distinct ``width``-word shingles. Shorter, non-empty input yields one shingle."""
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def normalized_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def read_parquet_rows(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
