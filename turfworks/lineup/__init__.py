"""Select each slate's highest-scoring fantasy roster, subject to position quotas and a salary cap."""
