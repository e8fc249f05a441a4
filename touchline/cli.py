"""Credit user registrations to ad clicks, and run the jobs and reports around that."""

import os
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from touchline.functions.clock import MINUTE_MS, epoch_ms
from touchline.operators.pairing import PairingRule
from touchline.plans.attribution import live, replay
from touchline.plans.attribution.incremental import IncrementalAttribution
from touchline.plans.attribution.takeover import STARTING_CHOICES, take_over
from touchline.plans.feeds.files import LoadedFiles, quarantine
from touchline.plans.feeds.landing import DeviceEventTable, TopicArchive
from touchline.plans.index.erasure import RetainedTables
from touchline.plans.live.health import start_feed_health
from touchline.queries import all_queries
from touchline.rules import COUNTRIES, REGISTRATION_PATHS, WAIT_MS
from touchline.session import get_session
from touchline.sinks.index import IndexTarget, resolve_folder
from touchline.sources.events import read_events
from touchline.sources.messages import AdMessages, Formats, GatewayMessages
from touchline.sources.tables import AD, GATEWAY, TOPIC_TABLES
from touchline.sources.text import read_numbered_lines
from touchline.sources.topics import FolderTopicSource, KafkaTopicSource, TopicSource
from touchline.storage.files import Folder
from touchline.streaming.job import StreamJob
from touchline.streaming.layout import StateLayout


def _add_folder_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--folder",
        required=True,
        help="shared folder for the job's tables and checkpoint",
    )


def _add_tables_options(parser: ArgumentParser) -> None:
    parser.add_argument("--tables", required=True, help="folder of the stored tables")


def _add_topic_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--brokers", help="Kafka brokers as host:port, separated by commas"
    )
    source.add_argument(
        "--records", help="folder of fetched records, with a sub-folder for each topic"
    )
    for feed, topic in TOPIC_TABLES.items():
        parser.add_argument(f"--{feed}-topic", default=topic)
        parser.add_argument(
            f"--{feed}-group", help=f"Kafka consumer group for the {feed} topic"
        )
        parser.add_argument(
            f"--{feed}-partitions",
            type=int,
            help="lets Kafka seek to committed offsets",
        )
    parser.add_argument(
        "--kafka-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="may be repeated",
    )
    parser.add_argument(
        "--every",
        help='time between micro-batches, such as "1 minute"; default: catch up and stop',
    )


def _build_topics(args: Namespace) -> TopicSource:
    topic_names = {AD: args.ad_topic, GATEWAY: args.gateway_topic}
    if args.records:
        return FolderTopicSource(root=args.records, names=topic_names)
    consumer_groups = {AD: args.ad_group, GATEWAY: args.gateway_group}
    partition_counts = {
        args.ad_topic: args.ad_partitions,
        args.gateway_topic: args.gateway_partitions,
    }
    return KafkaTopicSource(
        brokers=args.brokers,
        names=topic_names,
        groups={feed: group for feed, group in consumer_groups.items() if group},
        partitions={topic: count for topic, count in partition_counts.items() if count},
        options=dict(option.split("=", 1) for option in args.kafka_option),
    )


def _job(spark: SparkSession, args: Namespace) -> StreamJob:
    return StreamJob(Folder(spark, args.folder), args.every)


def _add_text_options(parser: ArgumentParser) -> None:
    for feed in (AD, GATEWAY):
        parser.add_argument(
            f"--{feed}-files",
            required=True,
            help=f"folder of the {feed} feed's text files",
        )


def _add_index_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--hosts",
        nargs="+",
        required=True,
        help="http(s) hosts of the index, or a stand-in folder",
    )
    parser.add_argument("--index", required=True, help="name of the index")
    parser.add_argument("--content-type", default=IndexTarget.content_type)
    parser.add_argument("--username", help="user name for basic authentication")
    parser.add_argument(
        "--password-env",
        metavar="NAME",
        help="environment variable that holds the password",
    )


def _index(spark: SparkSession, args: Namespace) -> IndexTarget:
    password = os.environ[args.password_env] if args.password_env else None
    target = IndexTarget(
        args.hosts, args.index, args.content_type, args.username, password
    )
    return resolve_folder(spark, target) if target.is_folder else target


def _add_filter_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--countries", nargs="+", default=COUNTRIES, help="countries whose clicks count"
    )
    parser.add_argument(
        "--paths",
        nargs="+",
        default=REGISTRATION_PATHS,
        help="request paths that register a user",
    )


def _build_formats(args: Namespace) -> Formats:
    return {AD: AdMessages(args.countries), GATEWAY: GatewayMessages(args.paths)}


def _add_expiry_options(parser: ArgumentParser) -> None:
    help_text = "none: events wait for ever; own: each for its own wait; shared: any timer of the device discards it"
    parser.add_argument(
        "--expiry", choices=("none", "own", "shared"), default="none", help=help_text
    )
    parser.add_argument("--wait-minutes", type=int, default=WAIT_MS // MINUTE_MS)


def _with_expiry(rule: PairingRule, args: Namespace) -> PairingRule:
    wait_ms = None if args.expiry == "none" else args.wait_minutes * MINUTE_MS
    return replace(rule, wait=wait_ms, shared_timers=args.expiry == "shared")


def _add_state_options(parser: ArgumentParser) -> None:
    help_text = "maps of waiting events: one for every 50,000 devices in the largest micro-batch, and several for a core"
    parser.add_argument(
        "--state-shards", type=int, default=StateLayout.shards, help=help_text
    )
    help_text = "groups into which five minutes of events are divided: one for every 50,000 events"
    parser.add_argument("--lanes", type=int, default=StateLayout.lanes, help=help_text)
    help_text = "for large micro-batches, entries into which each map is packed: one for every few hundred of its devices"
    parser.add_argument("--state-pages", type=int, help=help_text)


def _build_state_layout(args: Namespace) -> StateLayout:
    return StateLayout(args.state_shards, lanes=args.lanes, pages=args.state_pages)


def _add_ledger_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--ledger",
        help="folder that a live job and the replays into its index must have in common",
    )


def _get_ledger_folder(spark: SparkSession, args: Namespace) -> Folder | None:
    return Folder(spark, args.ledger) if args.ledger else None


def _run_live(spark: SparkSession, args: Namespace) -> None:
    """Pair the two topics and index the attributions."""
    topics = _build_topics(args)
    index = _index(spark, args)
    job = _job(spark, args)
    ledger = _get_ledger_folder(spark, args)
    if args.brokers and not (
        args.from_beginning
        or job.has_begun(0)
        or live.chosen_start(job).current.exists()
    ):
        raise SystemExit(
            "choose where the new job starts: run 'takeover' first, or pass --from-beginning"
        )
    if args.expiry == "none":
        live.start_live_attribution(
            topics, index, job, _build_state_layout(args), _build_formats(args), ledger
        ).awaitTermination()
        return
    rule = _with_expiry(live.IN_EVENT_TIME, args)
    slack_ms = args.slack_minutes * MINUTE_MS
    stream = live.expiring_attribution(
        topics,
        index,
        job,
        rule,
        _build_formats(args),
        slack_ms,
        _build_state_layout(args),
        ledger,
    )
    (stream.finish if args.finish else stream.start)().awaitTermination()


def _run_takeover(spark: SparkSession, args: Namespace) -> None:
    """Set where a new live job starts, and show what each choice rereads or skips of what a consumer group has read."""
    cutover_ms = time.time_ns() // 10**6 if args.switch is None else args.switch
    report_df = take_over(
        _build_topics(args).retained(spark),
        args.offsets,
        args.start_from,
        cutover_ms,
        _job(spark, args),
    )
    report_df.orderBy("topic", "partition_no", "start_from").show(
        report_df.count(), truncate=False
    )


def _run_restart(spark: SparkSession, args: Namespace) -> None:
    """Run the live job from a consumer group's committed offsets, and commit those it reaches."""
    commits = live.commit_log(Folder(spark, args.commits))
    topics = _build_topics(args)
    index = _index(spark, args)
    job = _job(spark, args)
    live.start_from_offsets(
        topics,
        args.group,
        commits,
        index,
        job,
        _build_state_layout(args),
        _build_formats(args),
    ).awaitTermination()


def _run_replay(spark: SparkSession, args: Namespace) -> None:
    """Pair the two feeds' text files and index the attributions."""
    rule = _with_expiry(replay.IN_CONTENT_ORDER, args)
    work_folder = Folder(spark, args.folder)
    index = _index(spark, args)
    replay.replay(
        args.ad_files,
        args.gateway_files,
        index,
        work_folder,
        rule,
        _build_formats(args),
        _get_ledger_folder(spark, args),
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Bring the stored attribution table up to an arrival cutoff."""
    IncrementalAttribution(Folder(spark, args.folder)).run(
        read_events(spark, args.tables), args.cutoff
    )


def _run_archive(spark: SparkSession, args: Namespace) -> None:
    """Dump the topics into daily text files for later replays."""
    TopicArchive(_job(spark, args)).start(_build_topics(args)).awaitTermination()


def _run_land(spark: SparkSession, args: Namespace) -> None:
    """Append the topics' clicks and registrations to one typed table."""
    DeviceEventTable(_job(spark, args)).start(
        _build_topics(args), _build_formats(args)
    ).awaitTermination()


def _run_health(spark: SparkSession, args: Namespace) -> None:
    """Keep hourly counts of the topics' broken, late and timely records."""
    start_feed_health(_build_topics(args), _job(spark, args)).awaitTermination()


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Load the feeds' text files into typed tables and quarantine their broken lines."""
    folder = Folder(spark, args.folder)
    formats = _build_formats(args)
    lines_by_feed = {
        AD: read_numbered_lines(spark, args.ad_files),
        GATEWAY: read_numbered_lines(spark, args.gateway_files),
    }
    quarantine(lines_by_feed, folder / "quarantine", formats)
    for feed, message_format in formats.items():
        LoadedFiles(folder / feed, message_format).load(lines_by_feed[feed])


def _run_erase(spark: SparkSession, args: Namespace) -> None:
    """Store the index, the registrations and the clicks without the users who are dormant at a cutoff."""
    tables = RetainedTables.of_stored(args.tables, Folder(spark, args.folder))
    tables.erase(args.cutoff).groupBy("table_name").count().show()
    if stale_paths := [folder.path for folder in tables.left_behind()]:
        raise SystemExit(
            "\n".join(
                [
                    "to complete the erasure, delete these folders of earlier runs:",
                    *stale_paths,
                ]
            )
        )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run one job or report over the stored tables."""
    result_df = all_queries()[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    stream_options = (_add_topic_options, _add_folder_options)
    index_options = (_add_index_options, _add_filter_options)
    live_parser = add_command(
        "live",
        _run_live,
        *stream_options,
        *index_options,
        _add_expiry_options,
        _add_state_options,
        _add_ledger_options,
    )
    live_parser.add_argument(
        "--slack-minutes",
        type=int,
        default=1,
        help="how far partitions may be read out of step",
    )
    live_parser.add_argument(
        "--from-beginning",
        action="store_true",
        help="let a new job read all that Kafka retains",
    )
    live_parser.add_argument(
        "--finish",
        action="store_true",
        help="end a job with expiry: release all it holds back",
    )
    takeover_parser = add_command("takeover", _run_takeover, *stream_options)
    takeover_parser.add_argument(
        "--offsets",
        required=True,
        help="CSV file of the group's topic, partition_no, next_offset",
    )
    takeover_parser.add_argument(
        "--start-from", required=True, choices=STARTING_CHOICES
    )
    takeover_parser.add_argument(
        "--switch",
        type=epoch_ms,
        help="ISO time at which the old deployment stopped; default: now",
    )
    restart_parser = add_command(
        "restart", _run_restart, *stream_options, *index_options, _add_state_options
    )
    restart_parser.add_argument(
        "--group", required=True, help="the consumer group whose commits to follow"
    )
    restart_parser.add_argument(
        "--commits", required=True, help="folder of the commit log"
    )
    add_command(
        "replay",
        _run_replay,
        _add_text_options,
        _add_folder_options,
        *index_options,
        _add_expiry_options,
        _add_ledger_options,
    )
    merge_parser = add_command(
        "merge", _merge, _add_tables_options, _add_folder_options
    )
    merge_parser.add_argument(
        "--cutoff",
        type=epoch_ms,
        help="take rows that arrived before this ISO time; default: all",
    )
    add_command("archive", _run_archive, *stream_options)
    add_command("land", _run_land, *stream_options, _add_filter_options)
    add_command("health", _run_health, *stream_options)
    add_command(
        "load", _run_load, _add_text_options, _add_folder_options, _add_filter_options
    )
    erase_parser = add_command(
        "erase", _run_erase, _add_tables_options, _add_folder_options
    )
    erase_parser.add_argument(
        "--cutoff",
        required=True,
        type=epoch_ms,
        help="erase users last seen before this ISO time",
    )
    query_parser = add_command("query", _run_query, _add_tables_options)
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; default: show its first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(get_session(), args)
