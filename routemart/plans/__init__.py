"""Model declaration and execution, from raw sources to stored tables."""

from routemart.plans.model import Model, model
from routemart.plans.warehouse import Warehouse

__all__ = ["Model", "Warehouse", "model"]
