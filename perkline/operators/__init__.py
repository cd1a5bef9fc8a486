"""Generic DataFrame operators that know no benefits column names."""
