"""DataFrame -> DataFrame operators: typed layer, marts, growth, reports, quality, diagnostics."""
