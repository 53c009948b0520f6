"""Connected components and stored intermediate tables, as the corpus operators use them."""

from blotter.operators.components import connected_components
from blotter.session import stored

__all__ = ["connected_components", "stored"]
