SELECT * FROM ${race_state_vectors}
