"""DataFrame-to-DataFrame operators: event selection, graphs, PageRank, ranking, days, top-n."""
