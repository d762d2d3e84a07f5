"""Apache Spark pipelines that turn raw utility meter usage feeds into pricing reports."""

import sys

from pyspark import cloudpickle

from meterloom.plans.landing import LandingZone
from meterloom.plans.pricing_run import PricingRun, StagedPricingRun
from meterloom.plans.publishing import Publication, ReportArchive
from meterloom.session import build_session
from meterloom.settings import RunSettings
from meterloom.sinks.sheets import SheetOptions
from meterloom.sources.inputs import InputError, Inputs
from meterloom.toolkit.staging import temporary_staging

__all__ = [
    "InputError",
    "Inputs",
    "LandingZone",
    "PricingRun",
    "Publication",
    "ReportArchive",
    "RunSettings",
    "SheetOptions",
    "StagedPricingRun",
    "build_session",
    "temporary_staging",
]

# Pickle the few helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
