"""Collect and cache hosted model responses so that a successful request is never billed twice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.models.hosted import HostedModel, pivot_replies, build_requests
from newsflow.plans.joins import anti_join_batch, lookup_join, prefilter_by_batch_keys
from newsflow.plans.staging import staged
from newsflow.sources.keys import KeyIndex
from newsflow.sources.table import Table


def collect_responses(
    articles: DataFrame, model: HostedModel, inputs: Table, responses: Table
) -> None:
    """Send the requests for ``articles`` (seq, content) not yet cached in ``responses``. Failed requests are retried.

    ``inputs`` maps each ``seq`` to the digest of its text, which is the join key to its responses.
    """
    with staged(model.inputs(articles)) as batch:
        inputs.append(
            anti_join_batch(
                batch.drop("model_input"), KeyIndex(inputs, "seq").near(batch), "seq"
            )
        )
        cached = prefilter_by_batch_keys(
            responses.read().filter(F.col("error").isNull()).select("digest", "task"),
            batch,
            "digest",
        )
        responses.append(
            model.send(
                build_requests(batch).join(cached, ["digest", "task"], "left_anti")
            )
        )


def read_saved_replies(inputs: Table, responses: Table) -> DataFrame:
    """Return the saved responses per ``seq``, in the schema that ``RecordedReplies`` expects."""
    return lookup_join(
        inputs.read().drop("input_tokens"),
        pivot_replies(responses.read()),
        "digest",
        "seq",
    ).drop("digest")
