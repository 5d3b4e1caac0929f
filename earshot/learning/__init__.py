"""Models trained with Spark ML: call classifiers, topics, segments and lapse risk."""
