"""Machine learning and statistical models that help curators with severities, products, aliases and anomalies."""
