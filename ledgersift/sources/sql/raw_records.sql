-- Every raw row of the 16 record feeds, with its source values by column name.
SELECT 'transactions' AS feed, batch_id, source_file,
       MAP {'transaction_id': transaction_id, 'account_id': account_id, 'card_id': card_id,
            'merchant_id': merchant_id, 'channel': channel, 'amount': amount, 'currency': currency,
            'txn_ts': txn_ts, 'status': status} AS source_values
FROM card_transactions
UNION ALL
SELECT 'customers', batch_id, source_file,
       MAP {'customer_id': customer_id, 'first_name': first_name, 'last_name': last_name, 'dob': dob,
            'email': email, 'phone': phone, 'address': address, 'tax_id': tax_id,
            'created_at': created_at, 'effective_at': effective_at}
FROM customers
UNION ALL
SELECT 'accounts', batch_id, source_file,
       MAP {'account_id': account_id, 'customer_id': customer_id, 'product_type': product_type,
            'open_date': open_date, 'status': status, 'currency': currency}
FROM accounts
UNION ALL
SELECT 'cards', batch_id, source_file,
       MAP {'card_id': card_id, 'account_id': account_id, 'card_type': card_type, 'pan': pan,
            'expiry': expiry, 'status': status, 'effective_at': effective_at}
FROM cards
UNION ALL
SELECT 'merchants', batch_id, source_file,
       MAP {'merchant_id': merchant_id, 'name': name, 'mcc': mcc, 'country': country,
            'risk_rating': risk_rating, 'status': status, 'effective_at': effective_at}
FROM merchants
UNION ALL
SELECT 'auth_attempts', batch_id, source_file,
       MAP {'attempt_id': attempt_id, 'transaction_id': transaction_id, 'decision': decision,
            'decline_reason': decline_reason, 'auth_ts': auth_ts}
FROM auth_attempts
UNION ALL
SELECT 'disputes', batch_id, source_file,
       MAP {'dispute_id': dispute_id, 'transaction_id': transaction_id, 'reason_code': reason_code,
            'amount': amount, 'status': status, 'raised_at': raised_at}
FROM disputes
UNION ALL
SELECT 'investigation_cases', batch_id, source_file,
       MAP {'case_id': case_id, 'priority': priority, 'status_code': status_code,
            'fraud_type_code': fraud_type_code, 'owner_employee_id': owner_employee_id,
            'opened_at': opened_at, 'closed_at': closed_at, 'legal_hold': legal_hold}
FROM investigation_cases
UNION ALL
SELECT 'case_transactions', batch_id, source_file,
       MAP {'case_id': case_id, 'transaction_id': transaction_id, 'linked_at': linked_at}
FROM case_transactions
UNION ALL
SELECT feed, batch_id, source_file,
       CASE feed
           WHEN 'chargebacks' THEN
               MAP {'chargeback_id': chargeback_id, 'dispute_id': dispute_id, 'scheme': scheme,
                    'amount': amount, 'stage': stage, 'processed_at': processed_at}
           WHEN 'fraud_alerts' THEN
               MAP {'alert_id': alert_id, 'transaction_id': transaction_id, 'rule_name': rule_name,
                    'score': score, 'triggered_at': triggered_at, 'disposition': disposition}
           WHEN 'transaction_devices' THEN
               MAP {'device_id': device_id, 'transaction_id': transaction_id, 'device_type': device_type,
                    'ip': ip, 'geo_country': geo_country}
           WHEN 'investigation_notes' THEN
               MAP {'note_id': note_id, 'case_id': case_id, 'author_employee_id': author_employee_id,
                    'note_text': note_text, 'created_at': created_at}
           WHEN 'case_parties' THEN
               MAP {'case_id': case_id, 'party_type': party_type, 'party_id': party_id, 'role': role}
           WHEN 'customer_contact_logs' THEN
               MAP {'contact_id': contact_id, 'customer_id': customer_id, 'direction': direction,
                    'contact_method': contact_method, 'do_not_contact': do_not_contact,
                    'contacted_at': contacted_at, 'employee_id': employee_id, 'note': note}
           WHEN 'employees' THEN
               MAP {'employee_id': employee_id, 'full_name': full_name, 'email': email, 'team': team, 'role': role}
       END AS own_values
FROM side_feeds
WHERE own_values IS NOT NULL
