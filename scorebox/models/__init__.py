"""Rating, network and forecasting models built from warehouse tables."""
