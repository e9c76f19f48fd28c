import re
from collections import Counter
from itertools import product

from motevault.llm import queries
from motevault.llm.__main__ import main
from motevault.llm.quality_rules import Rule, apply_rules, filter_by_rules
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, prose, words
from tests.support import collect_rows, get_sample_tables_dir


def compute_expected_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def test_metrics_match_reference_implementation(spark, tmp_path):
    long_text = prose(1, 60_000) + "\n" + prose(1, 200)
    repetitive_texts = ["a a a", "a a a a", "x y z\n \nx y z\n \nx y z "]
    texts = [*EDGE_CASE_TEXTS, *repetitive_texts, "<#> 5% & $|*", long_text]
    result = queries.quality_rules(
        spark, corpus.write_table(tmp_path, corpus.make_document_rows(texts))
    )
    assert [row[1:7] for row in collect_sorted_by_id(result)] == [
        compute_expected_metrics(text) for text in texts
    ]
    assert [row.kept for row in collect_sorted_by_id(result)] == [
        text is long_text for text in texts
    ]


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # This many trigrams produce about twenty 32-bit hash collisions.
    unique_words = " ".join(map(str, range(400_000)))
    result = collect_sorted_by_id(
        apply_rules(corpus.documents(spark, [unique_words, f"{unique_words} 7 8 9 10"]))
    )
    assert [row.n_repeat_words for row in result] == [0, 8]


def test_counts_repeats_in_all_short_texts_over_two_word_vocabulary(spark):
    texts = [
        " ".join(tokens)
        for length in range(9)
        for tokens in product(("a", "aa"), repeat=length)
    ]
    result = collect_sorted_by_id(apply_rules(corpus.documents(spark, texts)))
    assert [row.n_repeat_words for row in result] == [
        compute_expected_metrics(text)[4] for text in texts
    ]


def test_thresholds_are_inclusive(spark):
    half_repeated = f"{prose(1, 25)} {prose(2, 50)} {prose(1, 25)}"
    over_half_repeated = f"{prose(1, 25)} {prose(2, 49)} {prose(1, 25)}"
    texts = [prose(1, 50), prose(1, 49), half_repeated, over_half_repeated]
    result = collect_sorted_by_id(apply_rules(corpus.documents(spark, texts)))
    assert [row.failed_rules for row in result] == [[], ["length"], [], ["repetition"]]


def test_each_rule_rejects_violating_text(spark):
    # Corrupt the same clean text in a different way for each rule.
    clean_text = prose(3, 200)
    corrupted_by_rule = {
        "word_length": " ".join(
            word if len(word) < 4 else word * 4 for word in words(clean_text)
        ),
        "symbols": clean_text.replace(".", " ##"),
        "stop_words": " ".join(word for word in words(clean_text) if len(word) > 4),
        "duplicate_lines": clean_text + "\nTop" * 9,
        "duplicate_line_text": clean_text + ("\n" + "x" * 400) * 3,
        "bullet_lines": "\n".join(f"- {line}" for line in clean_text.split("\n")),
        "ellipsis_lines": clean_text.replace(".\n", "... \n"),
    }
    result = collect_sorted_by_id(
        apply_rules(corpus.documents(spark, [clean_text, *corrupted_by_rule.values()]))
    )
    assert result[0].kept
    for rule, row in zip(corrupted_by_rule, result[1:], strict=True):
        assert rule in row.failed_rules and not row.kept


def test_rules_and_stop_words_are_configurable(spark):
    documents = corpus.documents(spark, ["Og så videre", "and so on"])
    rules = [Rule("danish", "n_stop_words", low=1)]
    assert collect_rows(filter_by_rules(documents, rules, {"og"}), "doc_id") == [(0,)]
    assert filter_by_rules(documents, []).count() == 2


def test_rule_results_match_sample_labels(spark):
    tables_dir = get_sample_tables_dir("sf0.01")
    evaluated_df = queries.quality_rules(spark, tables_dir).filter("n_words >= 50")
    labelled_df = evaluated_df.join(
        spark.read.parquet(f"{tables_dir}/labels.parquet"), "doc_id"
    )
    assert set(collect_rows(labelled_df, "quality", "kept")) == {(0, False), (1, True)}


def test_cli_saves_report(spark, tmp_path):
    tables_dir = corpus.write_table(tmp_path, corpus.make_document_rows([prose(1)]))
    main(["quality_rules", f"--tables={tables_dir}", f"--save={tables_dir}/report"])
    assert collect_rows(spark.read.parquet(f"{tables_dir}/report"), "kept") == [(True,)]


def test_filter_evaluates_text_once_without_python_udfs_or_shuffle(spark, tmp_path):
    tables_dir = corpus.write_table(tmp_path, corpus.make_document_rows(["a"]))
    plan = corpus.get_physical_plan(filter_by_rules(spark.read.parquet(tables_dir)))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("xxhash64(") == 1 and plan.count("sort_array(") == 2
