"""Table operators: plain ``DataFrame -> DataFrame`` functions, composable with ``DataFrame.transform``."""
