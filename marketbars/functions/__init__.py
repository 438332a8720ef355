"""Column expressions shared by the operators."""

from marketbars.functions.dates import year_of_date
from marketbars.functions.symbols import decoded_path, symbol_group, symbol_of_file, symbol_of_path

__all__ = ["year_of_date", "symbol_of_path", "symbol_of_file", "decoded_path", "symbol_group"]
