"""Column-level building blocks: draws, quantiles, parsing and rounding."""

from pricepaths.functions.draws import hash_uniform, seed_tag
from pricepaths.functions.normal import normal_quantile
from pricepaths.functions.symbols import (
    normalise_folder,
    parse_symbol_list,
    symbol_from_path,
    folder_from_path,
)

__all__ = [
    "hash_uniform",
    "seed_tag",
    "normal_quantile",
    "normalise_folder",
    "parse_symbol_list",
    "symbol_from_path",
    "folder_from_path",
]
