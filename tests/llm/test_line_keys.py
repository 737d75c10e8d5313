from pyspark.sql import functions as F
from pyspark.sql.functions import length

from pitwall.llm import line_dedup
from tests.llm.corpora import to_multiset, documents, generate_prose


def test_adds_segment_keys_only_to_short_lines(spark, monkeypatch):
    max_lengths = []
    original = line_dedup.add_segment_keys

    def spy(lines, *args):
        max_lengths.append(lines.agg(F.max(length("value"))).first()[0])
        return original(lines, *args)

    monkeypatch.setattr(line_dedup, "add_segment_keys", spy)
    short = generate_prose("short", 61)[:61]
    long = generate_prose("long", 200)
    other = generate_prose("other", 200)
    docs = documents(spark, list(enumerate([short, short[:59], long, other, long])))
    assert to_multiset(line_dedup.drop_repeated_lines(docs), "doc_id") == to_multiset(
        [(0,), (2,), (3,)]
    )
    assert max_lengths == [61]
