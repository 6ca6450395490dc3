"""Match outcome model: data splits, class weights, boosted trees, metrics and model selection."""
