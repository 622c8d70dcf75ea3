"""Statistical models. Predictive models are saved to a directory after training and loaded for scoring."""
