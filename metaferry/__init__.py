"""Plan, run and analyse metadata catalog migrations on Spark."""

from metaferry.model import (
    ENTRY_GROUP,
    KINDS,
    SOURCE,
    SYSTEMS,
    TAG_TEMPLATE,
    TARGET,
    Kind,
    Scope,
)
from metaferry.session import build_session
from metaferry.sources.inputs import Inputs
from metaferry.sources.workspace import Workspace

__all__ = [
    "ENTRY_GROUP",
    "KINDS",
    "SOURCE",
    "SYSTEMS",
    "TAG_TEMPLATE",
    "TARGET",
    "Inputs",
    "Kind",
    "Scope",
    "Workspace",
    "build_session",
]
