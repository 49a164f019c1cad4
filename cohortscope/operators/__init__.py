"""DataFrame-in, DataFrame-out operators for profiling, sampling and evaluation."""
