"""Test the abuse grammar and learned lexicon. All insults and threats are synthetic test data."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from dockcast.llm import abuse_grammar as grammar
from dockcast.llm.toxicity import THRESHOLD, ClauseParser, ToxicityModel
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_prose,
)

SLURS = ["zwarka", "zwarkum", "zwarkil", "zwarko", "blerf"]


def run(transducer: grammar.Transducer, symbols: list[int]) -> tuple[list[int], float]:
    state, outputs, weights = 0, [], []
    for symbol in symbols:
        state, output, weight = transducer.arcs[state][symbol]
        outputs.append(output)
        weights.append(weight)
    return outputs, math.prod(weights)


def compute_toxicity_weight(text: str) -> float:
    return sum(weight for _, _, weight in ClauseParser({}).matches(text))


def make_text_with_slurs(seed: int, slurs: list[str]) -> str:
    rng = random.Random(seed)
    words = generate_prose(seed, 80).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(slurs))
    return " ".join(words)


def test_composed_transducer_matches_cascade():
    rng = random.Random(2)
    composed = grammar.build_clause_grammar()
    cascade = grammar.build_cascade()
    for _ in range(300):
        symbols = rng.choices(grammar.SYMBOLS, k=25)
        outputs, weight = run(composed, symbols)
        for transducer in cascade:
            symbols, stage_weight = run(transducer, symbols)
            weight /= stage_weight
        assert outputs == symbols and weight == pytest.approx(1)


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What an idiot", 1),
        ("You IDIOT!", grammar.AIMED),
        ("You aren’t an idiot.", grammar.AIMED * grammar.NEGATED),
        ("It is not fine, you idiot.", grammar.AIMED),
        ("The witness said, you idiot.", grammar.AIMED * grammar.REPORTED),
        ('"Idiot." What a moron.', grammar.REPORTED + 1),
        ('"Come in. Sit down." What a moron.', 1),
        ('Use the 5" nail you idiot.', grammar.AIMED),
        ("« Quel crétin », quel abruti.", grammar.REPORTED + 1),
        ("I will kill you.", grammar.AIMED * grammar.THREATENED),
        ("Ich werde dich töten.", grammar.AIMED * grammar.THREATENED),
        (
            "Je ne vais pas vous tuer.",
            grammar.AIMED * grammar.THREATENED * grammar.NEGATED,
        ),
        ("Voy a matar a usted.", grammar.AIMED * grammar.THREATENED),
        ("Ich bitte dich, den Prozess zu töten.", 0),
        ("You can kill the process.", 0),
        (
            "I would never hurt you.",
            grammar.AIMED * grammar.THREATENED * grammar.NEGATED,
        ),
        ("Kill the process. You can restart it.", 0),
        ("An idiotic plan", 0),
        (
            "I said you are a stupid idiot moron loser.",
            4 * grammar.AIMED * grammar.REPORTED,
        ),
        ("Idiots never stay idiots.", 1 + grammar.NEGATED),
        ("No you stupid idiot.", 2 * grammar.AIMED),
        ("Te voy a matar.", grammar.AIMED * grammar.THREATENED),
        ("Je vais te tuer.", grammar.AIMED * grammar.THREATENED),
        ("Du Trottel!", grammar.AIMED),
        ("This will kill your process.", 0),
        ("I will kill your family.", grammar.AIMED * grammar.THREATENED),
        ("Shut your stupid mouth.", grammar.AIMED),
        ('"Come in. You idiot." It rained.', grammar.AIMED * grammar.REPORTED),
        ('"Come in. You idiot.\nIt "rained".', grammar.AIMED),
    ],
)
def test_clause_weight_depends_on_context(text, weight):
    assert compute_toxicity_weight(text) == pytest.approx(weight)


def reference_clause_weight(words: list[str]) -> float:
    """Compute the weight of one clause without quotes by scanning backward from each word."""

    def compute_discount(position: int) -> float:
        preceding = [word for word in words[:position] if word != "idiot"]
        negation_factor = (
            grammar.NEGATED if "not" in preceding[-grammar.MAX_CUE_DISTANCE :] else 1
        )
        return negation_factor * (grammar.REPORTED if "said" in preceding else 1)

    total = sum(
        compute_discount(position)
        for position, word in enumerate(words)
        if word == "idiot"
    )
    for position in (position for position, word in enumerate(words) if word == "you"):
        window = [i for i in range(position) if words[i] != "idiot"][
            -grammar.MAX_CUE_DISTANCE :
        ]
        cue_positions = [i for i in window if words[i] in ("kill", "you")]
        if cue_positions and words[cue_positions[-1]] == "kill":
            total += grammar.THREATENED * compute_discount(cue_positions[-1])
    return total * (grammar.AIMED if "you" in words else 1)


def test_weights_match_reference_and_increase_with_each_insult():
    rng, parser = random.Random(6), ClauseParser({})
    for _ in range(3_000):
        words = rng.choices(
            "idiot kill you not said so so so".split(), k=rng.randint(1, 9)
        )
        position = rng.randint(0, len(words))
        weight, weight_with_insult = (
            sum(match[2] for match in parser.matches(" ".join(clause)))
            for clause in (words, [*words[:position], "idiot", *words[position:]])
        )
        assert (
            weight_with_insult > weight == pytest.approx(reference_clause_weight(words))
        )


def test_clause_offsets_refer_to_original_text():
    text = "İyi günler. You moron, go."
    assert [text[start:end] for start, end, _ in ClauseParser({}).matches(text)] == [
        " You moron,"
    ]


def test_learns_insults_but_not_benign_words_from_duplicate_documents(spark):
    duplicate_text = f"{make_text_with_slurs(1, SLURS)} quaint harmless vocabulary"
    texts = [make_text_with_slurs(i, SLURS) for i in range(60)] + [duplicate_text] * 3
    label_rows = [(i, int(i < len(texts))) for i in range(400)]
    texts += [generate_prose(i, 80) for i in range(len(texts), 400)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, label int")
    model = ToxicityModel.fit(documents(spark, enumerate(texts)), labels_df)
    assert not {"quaint", "harmless", "vocabulary"} & set(model.insults)

    variants = [*SLURS, "zwarkesh"]
    unseen_texts = [
        make_text_with_slurs(i, variants) if i % 2 else generate_prose(i, 80)
        for i in range(500, 560)
    ]
    rows = collect_by_doc_id(model.score(documents(spark, enumerate(unseen_texts))))
    assert all((row.score >= THRESHOLD) == (doc_id % 2) for doc_id, row in rows.items())


def test_handles_edge_case_rows_and_empty_labels(spark):
    docs = make_edge_case_documents(spark, [(50, "I will kill you, you stupid idiot.")])
    model = ToxicityModel.fit(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert model == ToxicityModel()
    rows = model.score(docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(
        0 < row.score < 1 for row in rows
    )
    assert Counter(model.drop_toxic(docs).collect()) == Counter(
        make_edge_case_documents(spark).collect()
    )
    assert model.score(documents(spark, [])).isEmpty()
