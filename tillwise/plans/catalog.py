"""Registry of runnable jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwise.plans import (
    baskets,
    campaigns,
    coupons,
    evidence,
    experiments,
    loads,
    predictions,
    reports,
    segments,
    streams,
)

# A job is a public function of a plans module that returns a DataFrame.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        segments,
        campaigns,
        coupons,
        experiments,
        baskets,
        evidence,
        reports,
        loads,
        streams,
        predictions,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.signature(function).return_annotation is DataFrame
}
