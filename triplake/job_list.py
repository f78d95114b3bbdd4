"""Finding a job by name, and reading its options from text."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from triplake.feeds import FEEDS, Feed
from triplake.months import Month
from triplake.plans.loads import jobs as loads
from triplake.plans.models import jobs as models
from triplake.plans.quality import jobs as quality
from triplake.plans.reports import jobs as reports
from triplake.plans.responses import jobs as responses
from triplake.plans.retrieval import jobs as retrieval
from triplake.plans.warehouse import jobs as warehouse
from triplake.storage.database import Connection
from triplake.streaming import jobs as streaming

Job = Callable[..., DataFrame]

_OPTION_PARSERS: dict[object, Callable[[str], object]] = {
    bool: {"true": True, "false": False}.__getitem__,
    date: date.fromisoformat,
    Feed: FEEDS.__getitem__,
    Month: Month.parse,
    Connection: Connection,
    Callable: pkgutil.resolve_name,
}


def all_jobs() -> dict[str, Job]:
    """Every public function of a ``jobs`` module that takes a session and a data folder."""
    modules = (
        loads,
        warehouse,
        reports,
        quality,
        responses,
        retrieval,
        models,
        streaming,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def option_names(job: Job) -> list[str]:
    """The options that a job takes besides the session and the data folder."""
    return list(inspect.signature(job).parameters)[2:]


def parse_options(job: Job, texts: Mapping[str, str]) -> dict[str, object]:
    """Options as the types that the job declares: lists by commas, functions as ``module:name``."""
    unknown = texts.keys() - set(option_names(job))
    if unknown:
        raise ValueError(
            f"{job.__name__} takes {option_names(job)}, not {sorted(unknown)}"
        )
    declared = get_type_hints(job)
    return {name: _parse_option(text, declared[name]) for name, text in texts.items()}


def _parse_option(text: str, declared: type) -> object:
    origin = get_origin(declared) or declared
    if origin is UnionType:
        return _parse_option(text, get_args(declared)[0])
    if origin is Sequence:
        return [_parse_option(part, get_args(declared)[0]) for part in text.split(",")]
    try:
        return _OPTION_PARSERS.get(origin, origin)(text)
    except KeyError:
        raise ValueError(f"{text!r} is not a {origin.__name__}") from None
