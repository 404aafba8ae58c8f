"""Plans: the procurement model shared by all jobs, and the jobs themselves."""

from procura.plans.model import ProcurementModel

__all__ = ["ProcurementModel"]
