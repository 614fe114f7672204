"""Deployment settings, loaded from a properties file."""

import configparser
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from gantryflow.storage.files import Location

DESCRIPTIONS = {
    "feed.topics": "the topics to read, separated by commas; * for all topics of a folder",
    "feed.source": "a folder of raw messages as Parquet, or kafka:HOST:PORT[,HOST:PORT]",
    "passages.source": "a folder of decoded passages as Parquet; without it, streams decode the feed",
    "state.dir": "the shared folder in which each job keeps its read position and state",
    "output.dir": "the shared folder in which each job keeps its result tables",
    "key.separator": "what joins the parts of an exported key",
    "checkpoint.table": "the name of the checkpoint table in the output folder",
    "checkpoint.input": "the folder of checkpoint deliveries",
    "checkpoint.input.format": "csv, line-log or parquet",
    "checkpoint.initial": "Parquet rows with which a new checkpoint table starts",
    "watchlist.plates": "the watched plates, as Parquet",
    "watchlist.changes": "the log of edits to the watch list, as Parquet",
    "time.zone": "the zone in which days begin and window ends are spelled",
    "clock.second": "the epoch second that counts as now for live views, exports and purges; by default the clock's",
    "batch.seconds": "how often a batch starts",
    "batch.files": "how many files a batch reads; by default it is sized by bytes",
    "index.strict": "true to fail on a passage without plate or coordinates",
    "index.preview.rows": "how many documents of each batch to print",
    "replay.source": "the stored lines to publish again",
    "replay.format": "parquet for raw messages, or json for JSON-lines files",
    "replay.topic": "the topic given to JSON lines",
    "replay.resume.after": "the last position that counts as sent before the first run",
    "replay.step": "how many positions of each sequence to publish at a time",
    "replay.pause.seconds": "the wait between two steps",
    "retention.salt": "the secret that is hashed with the plates of older days",
    "retention.hash.days": "the age from which a day's plates are hashed",
    "retention.summary.days": "the age from which only a day's counts are kept",
}
DEFAULTS = {
    "checkpoint.input.format": "csv",
    "time.zone": "UTC",
    "batch.seconds": "5",
    "index.strict": "false",
    "index.preview.rows": "0",
    "replay.format": "parquet",
    "replay.topic": "cars",
    "replay.pause.seconds": "0",
    "retention.hash.days": "3",
    "retention.summary.days": "10",
}


class SettingsError(ValueError):
    """Raised when a setting is missing, unknown or invalid."""


class Settings:
    """String-valued settings. Empty values are treated as unset, and unknown names are rejected as likely typos."""

    def __init__(self, values: Mapping[str, str]):
        if unknown := sorted(set(values) - set(DESCRIPTIONS)):
            raise SettingsError(f"unknown settings: {', '.join(unknown)}")
        self._values = {
            **DEFAULTS,
            **{name: value for name, value in values.items() if value},
        }

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None, overrides: Iterable[str] = ()
    ) -> "Settings":
        """Load a properties file from any file system, then apply ``name=value`` overrides."""
        if path and not Location(spark, path).is_file():
            raise SettingsError(f"no properties file at {path}")
        file_values = (
            parse_properties(Location(spark, path).read_text()) if path else {}
        )
        return cls({**file_values, **parse_properties("\n".join(overrides))})

    def require(self, names: Iterable[str]) -> None:
        """Check that the given settings are set, raising a :class:`SettingsError` that lists all missing ones."""
        if missing := sorted(set(names) - set(self._values)):
            raise SettingsError(
                "missing settings:"
                + "".join(f"\n  {name}: {DESCRIPTIONS[name]}" for name in missing)
            )

    def __getitem__(self, name: str) -> str:
        self.require([name])
        return self._values[name]

    def get(self, name: str) -> str | None:
        """Return an optional setting, or None if it is unset."""
        return self._values.get(name)

    def integer(self, name: str, at_least: int = 0) -> int | None:
        """Parse a setting as an integer no less than ``at_least``, or return None if it is unset."""
        raw_value = self.get(name)
        if raw_value is not None and not (
            raw_value.removeprefix("-").isdecimal() and int(raw_value) >= at_least
        ):
            raise SettingsError(
                f"{name} must be a whole number from {at_least}, not {raw_value!r}"
            )
        return None if raw_value is None else int(raw_value)

    def choice(self, name: str, options: Iterable[str]) -> str:
        """Return a required setting after validating that it is one of ``options``."""
        if self[name] not in options:
            raise SettingsError(
                f"{name} must be one of {', '.join(options)}, not {self[name]!r}"
            )
        return self[name]


def parse_properties(text: str) -> dict[str, str]:
    """Parse ``name=value`` or ``name: value`` lines. ``#`` and ``!`` start comment lines; the last duplicate wins."""
    parser = configparser.ConfigParser(
        comment_prefixes=("#", "!"), interpolation=None, strict=False
    )
    try:
        parser.read_file(["[settings]", *(line.strip() for line in text.splitlines())])
    except configparser.Error as error:
        raise SettingsError(f"not a properties file: {error}") from error
    return dict(parser["settings"])
