"""Load, audit, publish and analyse learner events with Spark."""

from slatehouse.session import build_session
from slatehouse.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
