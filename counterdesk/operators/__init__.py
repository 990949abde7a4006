"""DataFrame-to-DataFrame operators: catalogue, tiers, search, orders, intents, dialog."""
