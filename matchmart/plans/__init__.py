"""Plans: the model graph, marts, analyses and the gated refresh."""
