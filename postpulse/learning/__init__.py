"""Machine learning jobs for posts: classifiers, lexicons, themes, related terms and forecasts."""
