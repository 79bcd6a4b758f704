"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar (see ``abuse_grammar``) is fixed. Additional insult terms are learned with Spark from
labelled documents in any language, and logistic calibration converts the total weight of a text's
matched clauses into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    left,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from dockcast.frames import prepare_lookup, materialize, spread
from dockcast.llm import abuse_grammar as grammar
from dockcast.llm.corpus import sample_labelled_documents, text_or_empty
from dockcast.llm.optimize import minimize, sigmoid

THRESHOLD = 0.7
# A term is a word, or a stem of one of these lengths followed by "*".
STEM_LENGTHS = (7, 6, 5, 4, 3)
# Prior calibration coefficients: intercept (log-odds), evidence weight and evidence density weight.
CALIBRATION_PRIOR = (-4.5, 4.5, 1.0)
CLAUSES_SCHEMA = "array<struct<start: long, end: long, weight: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Grammar-based toxicity classifier.

    ``insults`` maps learned terms to weights; the grammar's built-in insults have weight 1.
    ``curve`` holds the logistic calibration coefficients.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    curve: tuple[float, ...] = CALIBRATION_PRIOR

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_documents: int = 20_000
    ) -> ToxicityModel:
        """Fit the insult terms and calibration on at most ``max_documents`` labelled rows.

        ``labels`` has ``doc_id`` and ``label`` (1: toxic). Without labels, the model uses only the
        grammar and its built-in word lists.
        """
        sample = sample_labelled_documents(docs, labels, max_documents)
        sample = sample.select("doc_id", "text", (col("label") > 0).alias("toxic"))
        insults = learn_insults(sample)
        scored = sample.select(
            "doc_id", "toxic", cls(insults).assess("text").alias("found")
        )
        rows = sorted(
            scored.select(
                "doc_id", "toxic", "found.evidence", "found.n_chars"
            ).collect()
        )
        toxic, evidence, n_chars = (
            np.array([row[1:] for row in rows], float).reshape(-1, 3).T
        )
        features = _calibration_features(evidence, n_chars)

        def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
            logits = features @ coefficients
            prior_delta = coefficients - CALIBRATION_PRIOR
            loss = (
                np.sum(np.logaddexp(0, logits) - toxic * logits)
                + prior_delta @ prior_delta
            )
            return loss, (sigmoid(logits) - toxic) @ features + 2 * prior_delta

        return cls(
            insults,
            tuple(minimize(loss_and_gradient, np.array(CALIBRATION_PRIOR)).tolist()),
        )

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score``, matched ``clauses``, total ``evidence`` and ``n_chars``."""

        @arrow_udf(
            f"score double, clauses {CLAUSES_SCHEMA}, evidence double, n_chars long"
        )
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            parser = ClauseParser(self.insults)
            clause_type = pa.struct(
                {"start": pa.int64(), "end": pa.int64(), "weight": pa.float64()}
            )
            for texts in batches:
                clauses, n_chars = [], np.zeros(len(texts), np.int64)
                for row, doc_text in enumerate(map(pa.StringScalar.as_py, texts)):
                    clauses.append(list(parser.matches(doc_text)))
                    n_chars[row] = len(doc_text)
                evidence = np.array(
                    [sum(match[2] for match in matches) for matches in clauses], float
                )
                score = sigmoid(_calibration_features(evidence, n_chars) @ self.curve)
                yield pa.StructArray.from_arrays(
                    [
                        score,
                        pa.array(clauses, pa.list_(clause_type)),
                        evidence,
                        n_chars,
                    ],
                    ["score", "clauses", "evidence", "n_chars"],
                )

        return score_batches(text_or_empty(text))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1 and the matched ``clauses`` for every row.

        A null or empty text scores the same as a text with no matches. Null ids and duplicate rows
        are scored normally, extra columns are ignored, and empty input gives empty output. Texts
        are never truncated.
        """
        texts = spread(docs.select("doc_id", "text"))
        scored = texts.select("doc_id", self.assess("text").alias("found"))
        return scored.select("doc_id", "found.score", "found.clauses")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged and without a shuffle."""
        return docs.filter(self.assess("text")["score"] < threshold)


class ClauseParser:
    """Runs the composed grammar over texts."""

    # The "no" in "no you ..." is an interjection rather than a negation, so it is ignored.
    TOKEN = re.compile(r"no (?=you)|[^\W_]+(?:'(?:t|re)\b)?|[\"“”„«»,;:.!?\n]|\Z")
    # A quotation mark cannot open a quotation if it is attached to the end of the preceding text,
    # or if it is the last one on its line.
    CLOSING_MARK = re.compile(r"(?<=\S).(?!\w)|.[^\n\"“”„«»]*+(?![^\n])")

    def __init__(self, insults: Mapping[str, float]) -> None:
        self._arcs = grammar.build_clause_grammar().arcs
        weights = {**insults, **dict.fromkeys(grammar.INSULT_WORDS.split(), 1.0)}
        self._terms = {
            term: (grammar.INSULT, weight) for term, weight in weights.items()
        }
        for symbol, words in grammar.THREAT_WORDS.items():
            self._terms |= dict.fromkeys(words.split(), (symbol, 1.0))
        self._triggers = ahocorasick.Automaton()
        for term in self._terms:
            self._triggers.add_word(term.rstrip("*"), term)
        self._triggers.make_automaton()
        self._stem_starts = {
            term[: STEM_LENGTHS[-1]] for term in insults if term.endswith("*")
        }
        for symbol, words in grammar.CUE_WORDS.items():
            self._terms |= dict.fromkeys(words.split(), (symbol, 1.0))
        self._terms |= dict.fromkeys(["\n", ""], (grammar.STOP, 1.0))

    def matches(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Yield the start offset, end offset and weight of each matched clause."""
        # Replace dotted capital I first: it is the only letter whose lowercase form shifts offsets.
        text = text.replace("İ", "i").replace("’", "'").lower()
        if next(self._triggers.iter(text), None) is None:
            return
        state = 0
        start = 0
        clause_weight = 0.0
        verb_weight = 1.0
        for token in self.TOKEN.finditer(text):
            symbol, term_weight = self._terms.get(token[0]) or self._by_stem(token[0])
            if symbol == grammar.QUOTE and self.CLOSING_MARK.match(text, token.start()):
                symbol = grammar.UNQUOTE
            state, output, weight = self._arcs[state][symbol]
            if output in (grammar.INSULT, grammar.MENACE):
                # A threat that ends at its object is also scaled by the weight of its verb.
                clause_weight += (
                    term_weight
                    * weight
                    * (verb_weight if symbol == grammar.TARGET else 1.0)
                )
            elif output in grammar.ABUSE:
                verb_weight = weight
            elif output in grammar.CLAUSE_TERMINATORS:
                if output == grammar.MATCH:
                    yield start, token.end(), clause_weight * weight
                start, clause_weight = token.end(), 0.0

    def _by_stem(self, word: str) -> tuple[int, float]:
        if word[: STEM_LENGTHS[-1]] in self._stem_starts:
            for length in STEM_LENGTHS:
                if entry := self._terms.get(f"{word[:length]}*"):
                    return entry
        return grammar.WORD, 0.0


def learn_insults(sample: DataFrame, iterations: int = 2) -> dict[str, float]:
    """Return the terms that explain the sample's toxic labels, mapped to their precision.

    Precision alone is not enough: any rare word in a duplicated toxic text also occurs only in
    toxic documents. Each toxic document therefore distributes one unit of attribution among its
    terms, in proportion to their attribution in the previous iteration. Terms shared by many
    distinct documents accumulate nearly all of it. All group sizes are bounded by the sample.
    """
    words = array_distinct(
        regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]{3,}"), 0)
    )
    doc_words = sample.select("doc_id", "toxic", explode(words).alias("word"))
    word_counts = materialize(
        doc_words.groupBy("word").agg(
            count_if("toxic").alias("hits"), count("*").alias("uses")
        )
    )
    stems = [
        when(F.length("word") >= length, concat(left("word", lit(length)), lit("*")))
        for length in STEM_LENGTHS
    ]
    word_terms = word_counts.withColumn("term", explode(array("word", *stems))).dropna()
    candidates = (
        word_terms.groupBy("term")
        .agg(
            (F.sum("hits") / (F.sum("uses") + 1)).alias("precision"),
            count_if(col("hits") > 0).alias("variants"),
        )
        .filter("precision > 0.5 AND (variants >= 3 OR NOT endswith(term, '*'))")
    )
    term_lookup = (
        word_terms.filter("hits > 0")
        .join(candidates, "term")
        .select("word", "term", "precision")
    )
    doc_terms = (
        doc_words.filter("toxic").join(prepare_lookup(term_lookup), "word").drop("word")
    )
    doc_terms = materialize(doc_terms.distinct())

    attributions = doc_terms.withColumn("share", lit(1.0))
    share = col("claim") / F.sum("claim").over(Window.partitionBy("doc_id"))
    for _ in range(iterations):
        term_weights = attributions.groupBy("term").agg(
            expr("sum(share * pow(precision, 4)) AS claim")
        )
        attributions = doc_terms.join(prepare_lookup(term_weights), "term").withColumn(
            "share", share
        )
    term_stats = attributions.groupBy("term", "precision").agg(
        F.round(F.sum("share"), 6).alias("blame"),
        F.round(avg("share"), 6).alias("share"),
    )
    # Requiring a total attribution of 0.1 caps the result at ten terms per sampled document.
    selected_terms = term_stats.filter("blame >= 0.1 AND share >= 0.02")
    return dict(sorted(selected_terms.select("term", "precision").collect()))


def _calibration_features(evidence: np.ndarray, n_chars: np.ndarray) -> np.ndarray:
    density = evidence * 1000 / (n_chars + 500)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(density)]
    )
