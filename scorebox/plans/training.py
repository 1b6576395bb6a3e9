"""Job that trains the models on warehouse data and saves them to the store."""

from scorebox.functions.scoring import is_format
from scorebox.models import forecasts, styles
from scorebox.sources.store import Store


def train_models(store: Store) -> None:
    """Save both forecast models under `models/`, and publish their errors and the batting styles."""
    deliveries, matches = store.read("dw_match_innings", "dw_match_info")
    t20_inputs = deliveries, matches.filter(is_format("T20"))
    forecasts.predict_chase_win_probability(
        store, forecasts.build_chase_states(*t20_inputs)
    )
    forecasts.forecast_first_innings(store, forecasts.build_halfway_states(*t20_inputs))
    clustered = store.publish(
        "batting_styles",
        styles.cluster_batting_styles(styles.build_scoring_profiles(*t20_inputs)),
    )
    store.publish("style_centres", styles.style_centres(clustered))
