SELECT feed, batch_id, reference_id, masked_value FROM payment_identifiers
