"""Test that multi-shuffle operators recover from repeated shuffle file loss."""

from skysift.llm.jaccard_join import jaccard_components
from tests.llm import test_jaccard_join, test_passage_dedup
from tests.llm.corpus import collect_by_id, documents, replace_random_words, random_text
from tests.test_lost_executors import check_with_shuffle_loss

TEXTS = {n: replace_random_words(random_text(n % 20, 150), n, n % 3) for n in range(60)}


def test_jaccard_join_recovers_from_shuffle_loss(spark):
    expected = test_jaccard_join.brute_force(TEXTS, 5, 80)

    def check() -> None:
        assert (
            collect_by_id(jaccard_components(documents(spark, TEXTS.items())))
            == expected
        )

    check_with_shuffle_loss(spark, check)


def test_passage_dedup_recovers_from_shuffle_loss(spark):
    expected = test_passage_dedup.brute_force(TEXTS)

    def check() -> None:
        assert test_passage_dedup.deduplicated(spark, TEXTS) == expected

    check_with_shuffle_loss(spark, check)
