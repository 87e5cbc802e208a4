"""Ingestion commands for crawling, publishing and loading articles."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from newsflow.cli.options import (
    STREAMING_OPTIONS,
    INDEX_OPTION,
    JOURNAL_OPTION,
    LANDING_OPTION,
    STORE_OPTION,
    EMBEDDING_SIZE_OPTION,
    command,
    open_journal,
    option,
    required_option,
    build_runner,
)
from newsflow.functions.rss import DEFAULT_FORMATS, FEED_FORMATS
from newsflow.jobs.extract import (
    crawl,
    dump_raw_articles,
    forward_messages,
    publish_new_articles,
)
from newsflow.jobs.ingest import Sinks, ingest, quarantine_invalid
from newsflow.jobs.replies import collect_responses, read_saved_replies
from newsflow.jobs.store import upsert_corrections
from newsflow.models.hosted import HostedModel
from newsflow.models.lexicon import Lexicon
from newsflow.models.offline import OfflineModels
from newsflow.models.trained import TrainedModels
from newsflow.operators.enrichment import Enricher, RecordedReplies
from newsflow.operators.messages import to_articles
from newsflow.operators.outcomes import count_outcomes
from newsflow.operators.pages import poll_feeds
from newsflow.rules import BODY_CLASS
from newsflow.schemas import (
    CATEGORY_TERMS,
    FEED_POLLS,
    MODEL_REPLIES,
    PAGE_RESPONSES,
    TOKEN_RANKS,
)
from newsflow.sources import layouts
from newsflow.sources.dataset import read_rows, stream_rows
from newsflow.sources.topic import open_topic
from newsflow.sources.web import Fetcher, HttpFetcher, RecordedFetcher
from newsflow.streaming.feeds import poll_live_feeds, publish_poll_stream
from newsflow.streaming.messages import ingest_continuously

SOURCE_OPTION = required_option(
    "--source", "the messages: a folder, an outbox, or kafka://host:port/topic"
)
CONNECTIONS_OPTION = option(
    "--connections",
    "the most requests in flight (default: as many as the cluster can run)",
    type=int,
)
HTTP_OPTIONS = (
    CONNECTIONS_OPTION,
    option(
        "--host-connections",
        "the most requests in flight to one site (default: %(default)s)",
        type=int,
        default=4,
    ),
    option(
        "--host-pause",
        "seconds between a connection's requests to one site",
        type=float,
        default=0.0,
    ),
    option(
        "--formats",
        "the feed formats (default: rss2)",
        nargs="+",
        choices=FEED_FORMATS,
        default=DEFAULT_FORMATS,
    ),
)
PAGE_FETCH_OPTIONS = (
    *HTTP_OPTIONS,
    option("--responses", "recorded page responses to use instead of the live web"),
    option(
        "--body-class",
        "the class of an article's paragraphs (default: %(default)s)",
        default=BODY_CLASS,
    ),
)
HOSTED_MODEL_KWARGS = {"nargs": 3, "metavar": ("URL", "CHAT_MODEL", "EMBEDDING_MODEL")}
VOCABULARY_OPTION = option(
    "--vocabulary",
    "the hosted model's byte-pair ranks; without them each byte counts as a token",
)
MODEL_OPTIONS = (
    option("--replies", "enrich from these recorded model replies"),
    option("--hosted", "enrich with a hosted model", **HOSTED_MODEL_KWARGS),
    VOCABULARY_OPTION,
    option("--trained", "enrich with the models that 'train' saved in this folder"),
    option(
        "--lexicon",
        "the word list of the offline models, which enrich when nothing else is chosen",
    ),
    CONNECTIONS_OPTION,
    EMBEDDING_SIZE_OPTION,
)


@command(
    "crawl",
    required_option("--feeds", "a text file with one feed url per line"),
    required_option("--polls", "the table that records the polls"),
    required_option("--responses", "the table that records the page responses"),
    *HTTP_OPTIONS,
)
def crawl_feeds(spark: SparkSession, args: Namespace) -> None:
    """Poll live feeds once, fetch their new article pages, and record every response."""
    polls = layouts.POLLS.at(spark, args.polls)
    responses = layouts.RESPONSES.at(spark, args.responses)
    crawl(
        _read_feed_urls(spark, args.feeds),
        _build_live_fetcher(args),
        polls,
        responses,
        formats=args.formats,
    )


@command(
    "extract",
    option("--polls", "recorded feed polls"),
    option("--feeds", "a text file with one feed url per line, to poll live instead"),
    required_option("--outbox", "the table of published messages"),
    option(
        "--topic",
        "also forward the messages to this folder or to kafka://host:port/topic",
    ),
    *PAGE_FETCH_OPTIONS,
    *STREAMING_OPTIONS,
)
def extract(spark: SparkSession, args: Namespace) -> None:
    """Publish one JSON message for each new article link."""
    if bool(args.polls) == bool(args.feeds):
        raise SystemExit("Give either --polls or --feeds.")
    outbox = layouts.OUTBOX.at(spark, args.outbox)
    fetcher = _build_fetcher(spark, args)

    def publish(polls: DataFrame) -> None:
        publish_new_articles(polls, fetcher, outbox, args.body_class, args.formats)
        if args.topic:
            forward_messages(outbox, open_topic(args.topic).send, args.topic)

    if args.checkpoint and args.feeds:
        poll_live_feeds(
            _read_feed_urls(spark, args.feeds),
            _build_live_fetcher(args),
            publish,
            build_runner(args),
        ).awaitTermination()
    elif args.checkpoint:
        publish_poll_stream(
            stream_rows(spark, args.polls, FEED_POLLS), publish, build_runner(args)
        ).awaitTermination()
    elif args.feeds:
        publish(
            poll_feeds(_read_feed_urls(spark, args.feeds), _build_live_fetcher(args))
        )
    else:
        publish(read_rows(spark, args.polls, FEED_POLLS))


@command(
    "dump-raw",
    required_option("--polls", "recorded feed polls"),
    required_option("--dump", "the raw article table"),
    *PAGE_FETCH_OPTIONS,
)
def dump_raw(spark: SparkSession, args: Namespace) -> None:
    """Save new articles as raw JSON, partitioned by fetch date."""
    polls = read_rows(spark, args.polls, FEED_POLLS)
    raw_table = layouts.RAW_ARTICLES.at(spark, args.dump)
    dump_raw_articles(
        polls, _build_fetcher(spark, args), raw_table, args.body_class, args.formats
    )


@command(
    "ingest",
    SOURCE_OPTION,
    STORE_OPTION,
    INDEX_OPTION,
    LANDING_OPTION,
    JOURNAL_OPTION,
    option(
        "--landing-key",
        "what makes landing records equal",
        choices=("file_name", "link"),
        default="file_name",
    ),
    option(
        "--print",
        "print the decoded articles of each streamed batch",
        action="store_true",
    ),
    option(
        "--batch-limit",
        "the most files, or Kafka messages, in one streamed batch",
        type=int,
    ),
    *MODEL_OPTIONS,
    *STREAMING_OPTIONS,
)
def load_messages(spark: SparkSession, args: Namespace) -> None:
    """Validate and enrich messages, and load them into the store, the search index and the landing table."""
    sinks = Sinks(
        open_journal(spark, args),
        layouts.STORE.at(spark, args.store),
        layouts.INDEX.at(spark, args.index),
        layouts.LANDING.at(spark, args.landing),
        args.embedding_size,
        args.landing_key,
    )
    topic = open_topic(args.source)
    enricher = _build_enricher(spark, args)
    if args.checkpoint:
        messages = topic.stream(spark, args.batch_limit)
        ingest_continuously(
            messages, enricher, sinks, build_runner(args), args.print
        ).awaitTermination()
    else:
        count_outcomes(ingest(topic.read(spark), enricher, sinks)).show()


@command(
    "ask-model",
    SOURCE_OPTION,
    required_option("--hosted", "the model", **HOSTED_MODEL_KWARGS),
    required_option(
        "--replies", "the table of replies per message, for 'ingest --replies'"
    ),
    VOCABULARY_OPTION,
    CONNECTIONS_OPTION,
)
def ask_model(spark: SparkSession, args: Namespace) -> None:
    """Fetch hosted model replies for messages. Reruns only send requests that have no saved response."""
    inputs = layouts.MODEL_INPUTS.at(spark, f"{args.replies}/_inputs")
    responses = layouts.MODEL_ANSWERS.at(spark, f"{args.replies}/_answers")
    collect_responses(
        to_articles(open_topic(args.source).read(spark)),
        _build_hosted_model(spark, args),
        inputs,
        responses,
    )
    layouts.REPLIES.at(spark, args.replies).replace(
        read_saved_replies(inputs, responses)
    )


@command(
    "correct", SOURCE_OPTION, STORE_OPTION, JOURNAL_OPTION, INDEX_OPTION, *MODEL_OPTIONS
)
def correct(spark: SparkSession, args: Namespace) -> None:
    """Upsert article corrections using the latest message for each URL."""
    articles = _build_enricher(spark, args)(
        to_articles(open_topic(args.source).read(spark))
    )
    store = layouts.STORE.at(spark, args.store)
    index = layouts.INDEX.at(spark, args.index)
    changes = upsert_corrections(
        articles, store, args.embedding_size, open_journal(spark, args), index
    )
    changes.groupBy("action").count().show()


@command(
    "quarantine",
    SOURCE_OPTION,
    required_option("--quarantine", "the table of invalid messages"),
)
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write invalid messages to the quarantine table with their rejection reason."""
    quarantine_invalid(
        open_topic(args.source).read(spark),
        layouts.QUARANTINE.at(spark, args.quarantine),
    )


COMMANDS = (
    crawl_feeds,
    extract,
    dump_raw,
    load_messages,
    ask_model,
    correct,
    quarantine,
)


def _read_feed_urls(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.text(path)
        .selectExpr("trim(value) AS feed_url")
        .filter("feed_url != ''")
    )


def _build_live_fetcher(args: Namespace) -> Fetcher:
    return HttpFetcher(
        connections=args.connections,
        host_connections=args.host_connections,
        host_pause=args.host_pause,
    )


def _build_fetcher(spark: SparkSession, args: Namespace) -> Fetcher:
    return (
        RecordedFetcher(read_rows(spark, args.responses, PAGE_RESPONSES))
        if args.responses
        else _build_live_fetcher(args)
    )


def _build_enricher(spark: SparkSession, args: Namespace) -> Enricher:
    if sum(map(bool, (args.replies, args.hosted, args.trained, args.lexicon))) > 1:
        raise SystemExit(
            "Give at most one of --replies, --hosted, --trained and --lexicon."
        )
    if args.replies:
        return partial(_enrich_from_latest_replies, args.replies, bool(args.checkpoint))
    if args.hosted:
        return _build_hosted_model(spark, args)
    if args.trained:
        return TrainedModels.load(spark, args.trained)
    lexicon = (
        Lexicon(read_rows(spark, args.lexicon, CATEGORY_TERMS))
        if args.lexicon
        else None
    )
    return OfflineModels(lexicon, args.embedding_size)


def _build_hosted_model(spark: SparkSession, args: Namespace) -> HostedModel:
    vocabulary = (
        read_rows(spark, args.vocabulary, TOKEN_RANKS) if args.vocabulary else None
    )
    return HostedModel(
        *args.hosted, connections=args.connections, vocabulary=vocabulary
    )


def _enrich_from_latest_replies(
    path: str, small_batches: bool, articles: DataFrame
) -> DataFrame:
    replies = read_rows(articles.sparkSession, path, MODEL_REPLIES)
    return RecordedReplies(replies, small_batches=small_batches)(articles)
