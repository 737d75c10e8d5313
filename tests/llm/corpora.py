"""Small test corpora. All text is synthetic, and some is intentionally malformed."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from functools import cache
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.small_tables import from_rows

Docs = list[tuple[int | None, str | None]]

# Column names the operators use themselves, added as unrelated inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "text_hash found doc lines words kept spans size id ids start score place turn shard slot "
    "component_id item_id n_lines features pool block"
).split()
_FUNCTION_WORDS = "the of and to in is that with".split()
_SYLLABLES = "an be co da el fi go hu in ja ko lu me no or pa qui re sto tu".split()


@cache
def _build_vocabulary() -> tuple[list[str], list[float]]:
    synthetic_words = [
        "".join(parts) for n in (2, 3) for parts in product(_SYLLABLES, repeat=n)
    ]
    vocabulary = _FUNCTION_WORDS + synthetic_words
    return vocabulary, list(
        accumulate(1 / (rank + 2) for rank in range(len(vocabulary)))
    )


def generate_prose(seed: object, n_words: int = 120) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng, (vocabulary, cum_weights) = random.Random(str(seed)), _build_vocabulary()
    sampled_words = rng.choices(vocabulary, cum_weights=cum_weights, k=n_words)
    sentences = (
        " ".join(sampled_words[start : start + 12]) for start in range(0, n_words, 12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(seed: int) -> str:
    """Generate one of four kinds of low-quality text, selected by the seed."""
    tokens = generate_prose(f"junk {seed}").replace(".", "").split()
    return [
        " ".join(f"{word.upper()}!!" for word in tokens),
        " | ".join(tokens),
        " ".join(f"{word}###" for word in tokens),
        " ".join(word for word in tokens[:6] for _ in range(20)),
    ][seed % 4]


def make_edge_case_docs() -> Docs:
    """Return docs with null, empty, blank, Unicode or long text; null, extreme or duplicate IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n\x0b\x0c"),
        (
            9004,
            "Zoë's 🏁 e\u0301 İΣ\u00a0 . x\u2028\u2003 \x00 <|endoftext|> a\x85 b\x1c, 日本語。",
        ),
        (9005, generate_prose("long", 20_000)),
        (9006, "z" * 30_000),
        (None, generate_prose("no id")),
        (None, None),
        (9007, generate_prose("repeated row")),
        (9007, generate_prose("repeated row")),
        (9008, generate_prose("one of two")),
        (9008, generate_prose("two of two")),
        (-(2**63), generate_prose("lowest")),
        (2**63 - 1, generate_prose("highest")),
    ]


def documents(spark: SparkSession, rows: Docs) -> DataFrame:
    """Build a multi-partition DataFrame of documents that includes every conflicting column."""
    extra_columns = (f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS)
    df = from_rows(spark, rows, "doc_id long, text string").repartition(3)
    return df.selectExpr("*", *extra_columns, "string(NULL) AS `odd.name`")


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows, or selected DataFrame columns, to a multiset for unordered comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns).collect()
    return Counter(map(tuple, rows))


def assert_passed_through(result: DataFrame, *replaced_columns: str) -> None:
    """Assert that the conflicting columns are unchanged, except those the operator overwrites."""
    passthrough_columns = [
        name for name in CONFLICTING_COLUMNS if name not in replaced_columns
    ]
    assert len(set(result.columns)) == len(result.columns)
    assert set(to_multiset(result, *passthrough_columns, "`odd.name`")) == {
        (*passthrough_columns, None)
    }
