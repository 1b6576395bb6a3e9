"""Load, repair and publish the star schema of teams, players, matches and deliveries."""
