"""Intermediate tables on the cluster's shared storage."""

from chisel.plans.workspace import stored

__all__ = ["stored"]
