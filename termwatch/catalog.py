"""Registry of the queries and jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from termwatch.jobs import (
    dashboard_model,
    exports,
    history,
    loads,
    merges,
    refresh,
    repairs,
)
from termwatch.models import clusters, dropout, effects, final_score
from termwatch.plans import deliveries, journeys, learners, outreach, overview, schools
from termwatch.streaming import learners as live_learners
from termwatch.streaming import sessions as live_sessions

Query = Callable[..., DataFrame]

_MODULES_BY_TOPIC = {
    "Term refresh": (refresh, dashboard_model),
    "Checks and clean tables": (deliveries, repairs),
    "Uploads": (loads, merges),
    "Exports": (exports,),
    "Learners": (learners,),
    "Outreach and risk": (outreach,),
    "Schools": (schools, history),
    "Funnel and retention": (journeys,),
    "Program overview": (overview,),
    "Live tables": (live_sessions, live_learners),
    "Models": (dropout, final_score, clusters, effects),
}


def _is_query(member: object) -> bool:
    return inspect.isfunction(member) and list(inspect.signature(member).parameters)[
        :2
    ] == ["spark", "data_dir"]


def get_queries_by_topic() -> dict[str, dict[str, Query]]:
    """Return the functions whose first parameters are `spark` and `data_dir`, keyed by topic and name."""
    return {
        topic: {
            name: member
            for module in modules
            for name, member in vars(module).items()
            if _is_query(member)
        }
        for topic, modules in _MODULES_BY_TOPIC.items()
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for queries in get_queries_by_topic().values()
        for name, query in queries.items()
    }
