"""Ship passenger demographics and survival prediction."""
