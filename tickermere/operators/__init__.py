"""Generic DataFrame operators, independent of the stock domain and the storage layer."""
