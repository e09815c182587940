"""Log format definitions: the fields in each qualifier's payloads and how to parse them.

To add a format, instantiate one of these classes and pass it to the jobs. There is no global
registry, so adding a format cannot affect an existing one.
"""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    from_json,
    get,
    sort_array,
    struct,
    udf,
    when,
)

from foldscan.functions.columns import evaluate_once
from foldscan.functions.payloads import (
    STANDARD_JSON,
    is_json_object,
    json_fields,
    parser_input,
    payload_text,
    string_items,
)
from foldscan.functions.text import whole_number

# A handler takes the name of the payload text column and returns a struct of parsed fields.
Handler = Callable[[str], Column]


@dataclass(frozen=True)
class LogFormat(ABC):
    """Base class for parsing the payloads stored under ``qualifier`` into ordered ``fields``."""

    qualifier: str
    fields: tuple[str, ...]

    @property
    def type(self) -> str:
        return self.qualifier.split("-")[1]

    @property
    def version(self) -> int:
        return int(self.qualifier.split("-")[3])

    def text(self, payload: Column) -> Column:
        """Convert payload bytes to the text that this format parses."""
        return payload_text(payload)

    @abstractmethod
    def record(self, text: str) -> Column:
        """Parse the ``text`` column into a single record value, or null if parsing fails."""

    @abstractmethod
    def unpack(self, record_column: str) -> dict[str, Column]:
        """Return a column for each field in ``record_column``, keyed by field name."""

    @abstractmethod
    def values(self, text: str) -> Column:
        """Return the fields as an array of strings, or null if parsing fails."""


@dataclass(frozen=True)
class PathFormat(LogFormat):
    """A format that extracts string fields from a JSON object using dot-separated ``paths``."""

    paths: tuple[str, ...]
    clue: str | None = None

    @classmethod
    def of(cls, qualifier: str, path_by_field: Mapping[str, str]) -> "PathFormat":
        return cls(qualifier, tuple(path_by_field), tuple(path_by_field.values()))

    def reading(self, *fields: str, **extra_paths: str) -> "PathFormat":
        """Return a copy projected to the given fields, so unused fields are not parsed or shuffled."""
        path_by_field = dict(zip(self.fields, self.paths))
        return PathFormat.of(
            self.qualifier, {name: path_by_field[name] for name in fields} | extra_paths
        )

    def only_if(self, field: str, prefix_pattern: str) -> "PathFormat":
        """Return a copy that prefilters for events whose ``field`` starts with ``prefix_pattern``.

        Payloads whose raw text cannot match are skipped and treated as unparseable. False positives
        are possible, so the caller must still apply its own filter.
        """
        json_key = self.paths[self.fields.index(field)].rpartition(".")[2]
        return replace(
            self, clue=rf'"{re.escape(json_key)}"\s*:\s*"?(?:{prefix_pattern})'
        )

    def text(self, payload: Column) -> Column:
        return parser_input(payload)

    def record(self, text: str) -> Column:
        return self.values(text)

    def unpack(self, record_column: str) -> dict[str, Column]:
        return {
            name: get(record_column, index) for index, name in enumerate(self.fields)
        }

    def values(self, text: str) -> Column:
        fields = json_fields(text, self.paths)
        if self.clue is None:
            return fields
        # JSON escapes can hide a match from the prefilter regex, so always parse text containing a backslash.
        return when(col(text).rlike(self.clue) | col(text).contains("\\"), fields)


@dataclass(frozen=True)
class HandledFormat(LogFormat):
    """A format whose ``handler`` parses payload text into a struct, or returns null to reject it."""

    handler: Handler

    def record(self, text: str) -> Column:
        return self.handler(text)

    def unpack(self, record_column: str) -> dict[str, Column]:
        return {name: col(record_column)[name] for name in self.fields}

    def values(self, text: str) -> Column:
        def to_string_array(record: Column) -> Column:
            return when(
                record.isNotNull(),
                array(*[record[name].cast("string") for name in self.fields]),
            )

        return evaluate_once(self.record(text), to_string_array)


def python_handler(function: Callable[[dict], Sequence], schema: str) -> Handler:
    """Build a UDF handler from ``function``, which maps a JSON object to values matching ``schema``.

    If the function raises on a missing or mistyped field, the payload is rejected without failing the job.
    """

    def parse_payload(text: str | None) -> tuple | None:
        if text is None:
            return None
        try:
            return tuple(function(json.JSONDecoder().raw_decode(text.lstrip())[0]))
        except (AttributeError, LookupError, TypeError, ValueError):
            return None

    return lambda text: udf(parse_payload, schema, useArrow=True)(
        when(is_json_object(text), col(text))
    )


def read_api_call(text: str) -> Column:
    """Parse an API call into typed fields. Malformed fields become null without rejecting the record."""
    paths = [
        "client.app",
        "method",
        "endpoint",
        "status",
        "latency_ms",
        "cached",
        "scopes",
    ]

    def build_record(parsed: Column) -> Column:
        texts, typed = parsed["texts"], parsed["typed"]
        app, method, endpoint, status, latency, cached, scopes = (
            get(texts, index) for index in range(len(paths))
        )
        fields = struct(
            app.alias("app"),
            method.alias("method"),
            endpoint.alias("endpoint"),
            whole_number(status).cast("int").alias("status"),
            whole_number(latency).alias("latency_ms"),
            when(typed["cached"].cast("string") == cached, typed["cached"]).alias(
                "cached"
            ),
            when(
                typed["scopes"].isNotNull(),
                sort_array(array_distinct(string_items(scopes))),
            ).alias("scopes"),
        )
        return when(texts.isNotNull(), fields)

    # String extraction cannot distinguish true from "true", so also parse with a typed schema.
    typed_fields = from_json(
        text, "cached boolean, scopes array<string>", STANDARD_JSON
    )
    return evaluate_once(
        struct(json_fields(text, paths).alias("texts"), typed_fields.alias("typed")),
        build_record,
    )


# Exported fields and their JSON paths for each log, in archive line order.
HTTP_ACCESS = PathFormat.of(
    "p-http_access-json-1",
    {
        "id": "id",
        "path": "request.path",
        "query": "request.query",
        "protocol": "request.protocol",
        "referer": "request.headers.Referer",
        "user_agent": "request.headers.User-Agent",
        "x_forwarded_for": "request.headers.X-Forwarded-For",
        "jsessionid": "request.headers.Cookie.JSESSIONID",
        "rememberme": "request.headers.Cookie.rememberMe",
        "status": "response.status",
        "duration": "response.duration",
        "size": "response.size",
        "content_type": "response.Content-Type",
    },
)
SYSLOG = PathFormat.of(
    "p-syslog-json-1",
    {"facility": "facility", "severity": "severity", "message": "message"},
)
API_ACCESS = HandledFormat(
    "p-api_access-json-1",
    ("app", "method", "endpoint", "status", "latency_ms", "cached", "scopes"),
    read_api_call,
)

# The formats that a migration exports by default.
ARCHIVED_FORMATS = (HTTP_ACCESS, SYSLOG)


def get_qualifiers(formats: Sequence[LogFormat]) -> list[str]:
    """Return the event store column qualifiers for the given formats."""
    return [log_format.qualifier for log_format in formats]
