"""Localized assistant replies and lesson topics for each supported language other than English."""

LOCALIZED_REPLIES = {
    "hi": {
        "score_check": "आपका स्कोर और उसके पाँच हिस्से आपके प्रोफ़ाइल पेज पर हैं।",
        "score_explanation": "देर से भरे बिल, अनियमित आय और कम पाठ स्कोर को घटाते हैं।",
        "score_improvement": "स्कोर बढ़ाने के लिए बिल समय पर भरें, हर महीने बचत करें और पाठ पूरे करें।",
        "lesson": "आपके लिए एक पाठ है (विषय: {topic})। उसकी क्विज़ पास करना आपके स्कोर में गिना जाता है।",
        "help": "आप अपना स्कोर पूछ सकते हैं, उसे बढ़ाने का तरीका जान सकते हैं या कोई पाठ माँग सकते हैं।",
        "fallback": "माफ़ कीजिए, बात समझ नहीं आई। कृपया अपने स्कोर या किसी पाठ के बारे में पूछें।",
        "no_input": "आपका संदेश खाली था। कृपया फिर से कोशिश करें।",
    },
    "mr": {
        "score_check": "तुमचा स्कोअर आणि त्याचे पाच भाग तुमच्या प्रोफाइल पानावर आहेत.",
        "score_explanation": "उशिरा भरलेली बिले, अनियमित उत्पन्न आणि कमी धडे यांमुळे स्कोअर कमी होतो.",
        "score_improvement": "स्कोअर वाढवण्यासाठी बिले वेळेवर भरा, दर महिन्याला बचत करा आणि धडे पूर्ण करा.",
        "lesson": "तुमच्यासाठी एक धडा आहे (विषय: {topic}). त्याची चाचणी उत्तीर्ण झाल्यास ती स्कोअरमध्ये मोजली जाते.",
        "help": "तुम्ही तुमचा स्कोअर, तो कसा वाढवायचा किंवा एखाद्या धड्याबद्दल विचारू शकता.",
        "fallback": "माफ करा, ते समजले नाही. कृपया तुमच्या स्कोअरबद्दल किंवा धड्याबद्दल विचारा.",
        "no_input": "तुमचा संदेश रिकामा होता. कृपया पुन्हा प्रयत्न करा.",
    },
    "te": {
        "score_check": "మీ స్కోరు, దాని ఐదు భాగాలు మీ ప్రొఫైల్ పేజీలో ఉన్నాయి.",
        "score_explanation": "ఆలస్యంగా కట్టిన బిల్లులు, స్థిరంగా లేని ఆదాయం, తక్కువ పాఠాలు స్కోరును తగ్గిస్తాయి.",
        "score_improvement": "స్కోరు పెంచుకోవడానికి బిల్లులు సమయానికి కట్టండి, ప్రతి నెల పొదుపు చేయండి, పాఠాలు పూర్తి చేయండి.",
        "lesson": "మీ కోసం ఒక పాఠం ఉంది (అంశం: {topic}). దాని క్విజ్ పాసైతే అది మీ స్కోరులో లెక్కకు వస్తుంది.",
        "help": "మీ స్కోరు గురించి, దాన్ని ఎలా పెంచుకోవాలో లేదా ఒక పాఠం గురించి అడగవచ్చు.",
        "fallback": "క్షమించండి, అర్థం కాలేదు. దయచేసి మీ స్కోరు లేదా పాఠం గురించి అడగండి.",
        "no_input": "మీ సందేశం ఖాళీగా ఉంది. దయచేసి మళ్లీ ప్రయత్నించండి.",
    },
    "kn": {
        "score_check": "ನಿಮ್ಮ ಸ್ಕೋರ್ ಮತ್ತು ಅದರ ಐದು ಭಾಗಗಳು ನಿಮ್ಮ ಪ್ರೊಫೈಲ್ ಪುಟದಲ್ಲಿವೆ.",
        "score_explanation": "ತಡವಾಗಿ ಕಟ್ಟಿದ ಬಿಲ್ಲುಗಳು, ಅಸ್ಥಿರ ಆದಾಯ ಮತ್ತು ಕಡಿಮೆ ಪಾಠಗಳು ಸ್ಕೋರ್ ಅನ್ನು ಇಳಿಸುತ್ತವೆ.",
        "score_improvement": "ಸ್ಕೋರ್ ಹೆಚ್ಚಿಸಲು ಬಿಲ್ಲುಗಳನ್ನು ಸಮಯಕ್ಕೆ ಕಟ್ಟಿ, ಪ್ರತಿ ತಿಂಗಳು ಉಳಿತಾಯ ಮಾಡಿ ಮತ್ತು ಪಾಠಗಳನ್ನು ಮುಗಿಸಿ.",
        "lesson": "ನಿಮಗಾಗಿ ಒಂದು ಪಾಠವಿದೆ (ವಿಷಯ: {topic}). ಅದರ ರಸಪ್ರಶ್ನೆಯಲ್ಲಿ ಉತ್ತೀರ್ಣರಾದರೆ ಅದು ನಿಮ್ಮ ಸ್ಕೋರಿಗೆ ಸೇರುತ್ತದೆ.",
        "help": "ನಿಮ್ಮ ಸ್ಕೋರ್, ಅದನ್ನು ಹೆಚ್ಚಿಸುವ ವಿಧಾನ ಅಥವಾ ಒಂದು ಪಾಠದ ಬಗ್ಗೆ ಕೇಳಬಹುದು.",
        "fallback": "ಕ್ಷಮಿಸಿ, ಅರ್ಥವಾಗಲಿಲ್ಲ. ದಯವಿಟ್ಟು ನಿಮ್ಮ ಸ್ಕೋರ್ ಅಥವಾ ಪಾಠದ ಬಗ್ಗೆ ಕೇಳಿ.",
        "no_input": "ನಿಮ್ಮ ಸಂದೇಶ ಖಾಲಿಯಾಗಿತ್ತು. ದಯವಿಟ್ಟು ಮತ್ತೆ ಪ್ರಯತ್ನಿಸಿ.",
    },
    "ta": {
        "score_check": "உங்கள் மதிப்பெண்ணும் அதன் ஐந்து பகுதிகளும் உங்கள் சுயவிவரப் பக்கத்தில் உள்ளன.",
        "score_explanation": "தாமதமான கட்டணங்கள், சீரற்ற வருமானம், குறைவான பாடங்கள் ஆகியவை மதிப்பெண்ணைக் குறைக்கும்.",
        "score_improvement": "மதிப்பெண் உயர கட்டணத்தை நேரத்தில் செலுத்தி, மாதந்தோறும் சேமித்து, பாடங்களை முடியுங்கள்.",
        "lesson": "உங்களுக்கு ஒரு பாடம் உள்ளது (தலைப்பு: {topic}). அதன் தேர்வில் வென்றால் அது மதிப்பெண்ணில் சேரும்.",
        "help": "உங்கள் மதிப்பெண், அதை உயர்த்தும் வழி அல்லது ஒரு பாடம் பற்றிக் கேட்கலாம்.",
        "fallback": "மன்னிக்கவும், புரியவில்லை. உங்கள் மதிப்பெண் அல்லது பாடம் பற்றிக் கேளுங்கள்.",
        "no_input": "உங்கள் செய்தி காலியாக இருந்தது. மீண்டும் முயற்சிக்கவும்.",
    },
    "gu": {
        "score_check": "તમારો સ્કોર અને તેના પાંચ ભાગ તમારા પ્રોફાઇલ પેજ પર છે.",
        "score_explanation": "મોડાં ભરેલાં બિલ, અનિયમિત આવક અને ઓછા પાઠ સ્કોર ઘટાડે છે.",
        "score_improvement": "સ્કોર વધારવા બિલ સમયસર ભરો, દર મહિને બચત કરો અને પાઠ પૂરા કરો.",
        "lesson": "તમારા માટે એક પાઠ છે (વિષય: {topic}). તેની ક્વિઝ પાસ કરશો તો તે તમારા સ્કોરમાં ગણાશે.",
        "help": "તમે તમારા સ્કોર વિશે, તેને વધારવાની રીત વિશે અથવા પાઠ વિશે પૂછી શકો છો.",
        "fallback": "માફ કરશો, સમજાયું નહીં. કૃપા કરીને તમારા સ્કોર અથવા પાઠ વિશે પૂછો.",
        "no_input": "તમારો સંદેશ ખાલી હતો. કૃપા કરીને ફરી પ્રયાસ કરો.",
    },
    "or": {
        "score_check": "ଆପଣଙ୍କ ସ୍କୋର ଓ ତାହାର ପାଞ୍ଚଟି ଭାଗ ଆପଣଙ୍କ ପ୍ରୋଫାଇଲ ପୃଷ୍ଠାରେ ଅଛି।",
        "score_explanation": "ଡେରିରେ ଦିଆଯାଇଥିବା ବିଲ, ଅନିୟମିତ ଆୟ ଓ କମ ପାଠ ସ୍କୋର କମାଇଥାଏ।",
        "score_improvement": "ସ୍କୋର ବଢ଼ାଇବା ପାଇଁ ସମୟରେ ବିଲ ଦିଅନ୍ତୁ, ପ୍ରତି ମାସ ସଞ୍ଚୟ କରନ୍ତୁ ଓ ପାଠ ଶେଷ କରନ୍ତୁ।",
        "lesson": "ଆପଣଙ୍କ ପାଇଁ ଏକ ପାଠ ଅଛି (ବିଷୟ: {topic})। ଏହାର କୁଇଜ ପାସ କଲେ ତାହା ଆପଣଙ୍କ ସ୍କୋରରେ ଗଣାଯିବ।",
        "help": "ଆପଣ ନିଜ ସ୍କୋର, ତାହା ବଢ଼ାଇବାର ଉପାୟ କିମ୍ବା ପାଠ ବିଷୟରେ ପଚାରିପାରିବେ।",
        "fallback": "କ୍ଷମା କରନ୍ତୁ, ବୁଝିହେଲା ନାହିଁ। ଦୟାକରି ଆପଣଙ୍କ ସ୍କୋର କିମ୍ବା ପାଠ ବିଷୟରେ ପଚାରନ୍ତୁ।",
        "no_input": "ଆପଣଙ୍କ ବାର୍ତ୍ତା ଖାଲି ଥିଲା। ଦୟାକରି ପୁଣି ଚେଷ୍ଟା କରନ୍ତୁ।",
    },
}

LOCALIZED_TOPICS = {
    "hi": {
        "loans": "ऋण",
        "savings": "बचत",
        "upi": "UPI",
        "interest": "ब्याज",
        "general": "सामान्य",
    },
    "mr": {
        "loans": "कर्ज",
        "savings": "बचत",
        "upi": "UPI",
        "interest": "व्याज",
        "general": "सामान्य",
    },
    "te": {
        "loans": "రుణాలు",
        "savings": "పొదుపు",
        "upi": "UPI",
        "interest": "వడ్డీ",
        "general": "సాధారణం",
    },
    "kn": {
        "loans": "ಸಾಲ",
        "savings": "ಉಳಿತಾಯ",
        "upi": "UPI",
        "interest": "ಬಡ್ಡಿ",
        "general": "ಸಾಮಾನ್ಯ",
    },
    "ta": {
        "loans": "கடன்",
        "savings": "சேமிப்பு",
        "upi": "UPI",
        "interest": "வட்டி",
        "general": "பொது",
    },
    "gu": {
        "loans": "લોન",
        "savings": "બચત",
        "upi": "UPI",
        "interest": "વ્યાજ",
        "general": "સામાન્ય",
    },
    "or": {
        "loans": "ଋଣ",
        "savings": "ସଞ୍ଚୟ",
        "upi": "UPI",
        "interest": "ସୁଧ",
        "general": "ସାଧାରଣ",
    },
}
