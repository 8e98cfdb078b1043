"""Jobs over the prediction service's logs: answering, coverage, sessions,
delays and the quality of suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import counts as C
from ..operators import feedback as FB
from ..operators import completion, fitting, kneser_ney, prefixes, pruning, ranking, typos
from ..operators import requests as RQ
from ..session import new_work_folder
from ..sources import kb_store
from ..sources.folders import written
from . import inputs


def asked_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The knowledge base of the contexts that users asked about."""
    return inputs.knowledge_base(spark, data_dir, RQ.asked_contexts(inputs.requests(spark, data_dir)))


def predict_next_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best next words of each distinct context users asked about."""
    return ranking.top_k_next_words(asked_knowledge_base(spark, data_dir), 5)


def serve_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request answered with up to its k best next words."""
    return RQ.serve_prediction_requests(asked_knowledge_base(spark, data_dir), inputs.requests(spark, data_dir))


def complete_typed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed text continued by up to five words."""
    # Written once: every further word looks up the same table.
    path = new_work_folder(spark, "best-next-words") + "/best"
    best = ranking.top_k_next_words(inputs.knowledge_base(spark, data_dir), 1).drop("rank")
    best.write.parquet(path)
    return completion.complete_typed_text(spark.read.schema(best.schema).parquet(path), inputs.requests(spark, data_dir))


def answer_unseen_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next words from the last word alone, for requests whose context is unknown."""
    return completion.answer_unseen_contexts(inputs.counts(spark, data_dir), inputs.requests(spark, data_dir))


def unseen_context_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many requests the knowledge base cannot answer."""
    return RQ.unseen_context_rate(inputs.ngrams(spark, data_dir), inputs.requests(spark, data_dir))


def frequent_request_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most requested contexts and whether the model knows them."""
    return RQ.frequent_request_contexts(inputs.ngrams(spark, data_dir), inputs.requests(spark, data_dir))


def typing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of each client session, split at 30 idle minutes."""
    return RQ.typing_sessions(inputs.requests(spark, data_dir))


def late_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that arrived over an hour late or before their client time."""
    return RQ.late_request_report(inputs.requests(spark, data_dir))


def request_volume_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and active sessions per ten-minute window of client time."""
    return RQ.request_volume_by_window(inputs.requests(spark, data_dir))


def suggestion_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of typed next words ranked first or in the top five."""
    return FB.suggestion_hit_rate(
        asked_knowledge_base(spark, data_dir), inputs.requests(spark, data_dir), inputs.feedback(spark, data_dir)
    )


def feedback_acceptance_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance of shown suggestions by model release and position."""
    return FB.feedback_acceptance_by_rank(inputs.feedback(spark, data_dir))


def heldout_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of the model's scores on the words users typed next."""
    return FB.heldout_perplexity(
        asked_knowledge_base(spark, data_dir), inputs.requests(spark, data_dir), inputs.feedback(spark, data_dir)
    )


def fit_interpolation_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend weights that best predict the words users typed next."""
    est = fitting.estimate_table(
        inputs.counts(spark, data_dir), inputs.requests(spark, data_dir), inputs.feedback(spark, data_dir)
    )
    # The optimiser reads the estimates about twice per round: cut the
    # lineage once into the shared checkpoint folder.
    from ..session import shared_folder

    shared_folder(spark)
    return fitting.fit_interpolation_weights(est.checkpoint(eager=True))


def lookup_from_stored_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """All next words of the word pairs users asked about, read from a store laid out for lookup."""
    root = new_work_folder(spark, "lookup")
    kb_store.write_store(written(inputs.knowledge_base(spark, data_dir), f"{root}/knowledge-base"), f"{root}/store")
    return kb_store.look_up(spark, f"{root}/store", RQ.asked_contexts(inputs.requests(spark, data_dir)))


def answer_misspelled_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next words for word pairs that are unknown because of a typing error."""
    contexts = C.context_counts(inputs.yearly_counts(spark, data_dir))
    meant = typos.meant_contexts(RQ.asked_contexts(inputs.requests(spark, data_dir)), contexts)
    meant = written(meant, new_work_folder(spark, "meant-contexts") + "/meant")
    return typos.answer_misspelled_contexts(inputs.knowledge_base(spark, data_dir, meant), meant)


def kneser_ney_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus scored with Kneser-Ney smoothing. How well these scores and the blended ones predict
    what users typed is written beside them, as ``perplexity``."""
    root = new_work_folder(spark, "kneser-ney")
    scores = written(kneser_ney.kneser_ney_scores(inputs.counts(spark, data_dir)), f"{root}/knowledge-base")
    compare_smoothing(spark, data_dir, scores).write.parquet(f"{root}/perplexity")
    return scores


def compare_smoothing(spark: SparkSession, data_dir: str, scores: DataFrame | None = None) -> DataFrame:
    """The perplexity of Kneser-Ney scores and of the blended ones, on the typed words that both can score."""
    if scores is None:
        scores = kneser_ney.kneser_ney_scores(inputs.counts(spark, data_dir))
    return kneser_ney.compare_perplexity(
        scores, asked_knowledge_base(spark, data_dir), inputs.requests(spark, data_dir), inputs.feedback(spark, data_dir)
    )


def pruned_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest trigrams that keep 95% of what trigrams gain over shorter estimates."""
    return pruning.prune_knowledge_base(inputs.stats(spark, data_dir), inputs.requests(spark, data_dir))


def keystroke_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of characters that users need not have typed with five suggestions in view."""
    return prefixes.keystroke_savings(
        asked_knowledge_base(spark, data_dir), inputs.requests(spark, data_dir), inputs.feedback(spark, data_dir)
    )
