"""Tests for the stemmer against known examples and a per-word SQL reference implementation."""

import itertools
import random

import duckdb
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from palate.functions.stemming import stem
from palate.operators.text import prepare_text, stem_corpus
from palate.plans import inputs_sql
from tests.support import column, physical_plan

# Expected word:stem pairs, derived by hand from the published stemming rules.
EXAMPLES = """
    by:by as:as skies:sky skis:ski dying:die news:news only:onli gently:gentl herring:herring
    herrings:herring proceeds:proceed proceeding:proceed caresses:caress cherries:cherri ties:tie
    cried:cri gaps:gap gas:gas kiwis:kiwi citrus:citrus hopping:hop hoping:hope agreed:agre
    feed:feed luxuriated:luxuri troubled:troubl sized:size falling:fall sing:sing aging:age
    cry:cri say:say saying:say youth:youth enjoyment:enjoy relational:relat rational:ration
    conditional:condit generously:generous general:general communal:communal arsenal:arsenal
    acidity:acid freshness:fresh hopefulness:hope sensibility:sensibl geology:geolog
    quickly:quick fluently:fluentli electrical:electr adoption:adopt agreement:agreement
    replacement:replac controlling:control roll:roll probate:probat rate:rate cease:ceas
    communicationally:communic universal:univers 1990s:1990s a1ing:a1e
"""

_SUFFIXES = """
    s es ss us sses ied ies eed eedly ed edly ing ingly y at bl iz tt ll tional ency ancy ably
    ently izer ization ational ation ator alism ality ally fulness ously ousness iveness ivity
    bility bly logy ogy fully lessly ly alize icate icity ical ful ness ative al ance ence er ic
    able ible ant ement ment ent ism ate ity ous ive ize sion tion ion e l w x 7
""".split()
_PREFIXES = [
    "",
    *"a b y ay by hop tr ox gener commun arsen relat inn exce sk oily".split(),
]


def _assert_agrees_with_sql(spark, documents):
    words = pa.table({"word": pa.array(itertools.chain(*documents), pa.string())})
    with duckdb.connect() as connection:
        connection.register("words", words)
        expected = dict(
            connection.sql(
                f"WITH {inputs_sql.stems_cte('words')} FROM stems"
            ).fetchall()
        )
    tokens = pa.array(documents, pa.list_(pa.string()))
    df = spark.createDataFrame(
        pa.table({"id": range(len(documents)), "tokens": tokens})
    )
    actual = column(stem_corpus(df.repartition(8), "tokens", "stems"), "stems")
    for document, stems in zip(documents, actual, strict=True):
        assert list(zip(document, stems, strict=True)) == [
            (w, expected[w]) for w in document
        ]


def test_stem_matches_known_examples(spark):
    expected = dict(pair.split(":") for pair in EXAMPLES.split())
    words_df = spark.createDataFrame(pa.table({"word": list(expected)}))
    assert (
        dict(words_df.select("word", stem(col("word")).alias("stem")).collect())
        == expected
    )


def test_stems_match_sql_for_all_suffix_pairs_and_sampled_triples(spark):
    rng = random.Random(3)
    words = [
        "".join(parts)
        for parts in itertools.product(_PREFIXES, ["", *_SUFFIXES], _SUFFIXES)
    ]
    words += [
        rng.choice(_PREFIXES) + "".join(rng.choices(_SUFFIXES, k=3))
        for _ in range(50_000)
    ]
    words += ["".join(letters) for letters in itertools.product("aysdei", repeat=5)]
    rng.shuffle(words)
    _assert_agrees_with_sql(spark, [words[start::500] for start in range(500)])


_WORD_STRATEGY = st.lists(
    st.sampled_from(_PREFIXES[1:] + _SUFFIXES), min_size=1, max_size=5
).map("".join)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(_WORD_STRATEGY | st.just("skies"), max_size=20),
        min_size=5,
        max_size=20,
    )
)
def test_stem_is_independent_of_adjacent_tokens(spark, documents):
    _assert_agrees_with_sql(spark, documents)


def test_stem_corpus_preserves_length_order_and_nulls(spark):
    tokens = [[], [""], ["", "skies", "skies", ""], ["y", "y", "yes"], None]
    df = spark.createDataFrame(enumerate(tokens), "id int, tokens array<string>")
    stems = column(stem_corpus(df, "tokens", "stems"), "stems")
    assert stems == [[], [""], ["", "sky", "sky", ""], ["y", "y", "yes"], None]


def test_prepare_text_avoids_shuffles_and_python_udfs(spark, small_tables):
    documents_df = spark.read.parquet(f"{small_tables}/documents.parquet")
    plan = physical_plan(prepare_text(documents_df, "text", "stems").select("stems"))
    assert "Exchange" not in plan and "Python" not in plan
